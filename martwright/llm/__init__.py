"""Text corpus preprocessing for language model training.

Operators that add columns preserve every input row and column, but overwrite an input column with the
same name as an output column. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

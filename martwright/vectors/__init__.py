"""Text encoders, vector collections, and exact and approximate search.

Spark handles partitioning, shuffling and ranking; NumPy runs the matrix operations on one Arrow batch at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

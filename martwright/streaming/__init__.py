"""Structured Streaming jobs whose output is independent of restarts and micro-batch boundaries."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

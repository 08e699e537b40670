"""Spark jobs that build a warehouse, reports and signals from stock market source files."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few Python functions that run inside tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Shelfline: a price catalogue for drink listings from several web shops, built on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Hybrid news recommendation on Spark: preparation, training, ranking and monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise the NumPy helpers with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Workforce analytics on Spark: batch, incremental and streaming jobs over employee records."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

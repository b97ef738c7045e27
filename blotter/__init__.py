"""Profile, classify and cluster incident reports on Spark, in batch or streaming mode."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

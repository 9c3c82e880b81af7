"""Football forecasting on Spark: ingest, features, models, backtests and publishing for many leagues."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

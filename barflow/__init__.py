"""PySpark pipelines that turn price bars into features, models, orders and performance reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

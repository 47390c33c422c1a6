"""Credit scoring of farm fields on Apache Spark: lakehouse, models and monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run on executors are serialized with the task
# and this package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

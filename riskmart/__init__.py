"""A transaction-risk warehouse on Apache Spark: ETL, OLAP, data mining and drift monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python helpers that run in tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

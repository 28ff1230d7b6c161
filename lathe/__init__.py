"""lathe: the data side of the machine-learning lifecycle on Apache Spark.

Load and profile tables, encode features, make reproducible splits, train and
tune models, score tables and streams, evaluate predictions, measure bias and
monitor data quality and drift.  Every operator takes and returns Spark
DataFrames and runs on Spark SQL, MLlib and Structured Streaming.
"""

import sys

from pyspark import cloudpickle

from lathe.session import build_session, workspace

# Functions of this package that run inside Python workers (pandas and Arrow
# batch functions) travel by value, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "workspace"]

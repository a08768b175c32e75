"""Batch and streaming Spark analytics for water network sensor telemetry."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run on executors by value, so executors only need
# PySpark, NumPy, pandas and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

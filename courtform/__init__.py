"""Basketball box-score ingest, team form and point-spread models on Apache Spark."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers that run inside tasks by value, so executors need only
# PySpark, NumPy and Arrow, not a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

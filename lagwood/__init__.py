"""Time-series features, price-change models and their diagnostics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so the package does not have to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

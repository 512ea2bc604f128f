"""Loan default analytics on Spark: load, audit, engineer features, train, explain and score."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the numerical helpers by value with the tasks that use them, so executors need numpy
# and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Train, run and evaluate safe/unsafe text classifiers on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used in Python tasks by value, so executors do not need this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

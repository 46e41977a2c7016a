"""Statistical models that are fitted and applied with Spark."""

from pyspark import cloudpickle

import cohortspark

# Pickle the few functions that run in Python workers by value, so executors need NumPy, pandas
# and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(cohortspark)

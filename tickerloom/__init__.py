"""Short-horizon stock ranking on Spark: from raw bar feeds to daily picks with explanations."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their
# tasks. Executors need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

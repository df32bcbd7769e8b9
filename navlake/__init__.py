"""Mutual-fund prices on Spark: from raw downloads to trailing metrics and peer ranks."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few NumPy helpers used in tasks are serialized with the job and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

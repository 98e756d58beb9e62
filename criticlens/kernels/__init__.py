"""Small NumPy and Arrow helpers that run inside Spark tasks, on one bounded batch at a time."""

import sys

from pyspark import cloudpickle

# Pickle these helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""PySpark jobs for keyed text and event data."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

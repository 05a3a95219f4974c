"""A gold price lakehouse on Spark that builds a silver layer, star schema and analytics from raw quotes and history."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the pandas helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

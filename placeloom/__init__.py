"""Placeloom: build a ranked address hierarchy from OpenStreetMap elements with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow kernels by value so they ship with their tasks. Executors need numpy and pyarrow,
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Turns long multichannel EEG and ECG recordings into labelled, queryable training data on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

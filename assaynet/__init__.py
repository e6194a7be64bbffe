"""Prepare, train, score and evaluate dense-network specimen classifiers on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value so executors only need NumPy and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

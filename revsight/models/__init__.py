"""Estimators and pipelines of the risk and sentiment models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, which then need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

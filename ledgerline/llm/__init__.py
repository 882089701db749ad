"""Operators that prepare text corpora for training language models, each on Spark DataFrames."""

import sys

from pyspark import cloudpickle

# Ship the task code of this package by value, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

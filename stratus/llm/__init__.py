"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies the operators to a folder of stored tables. Functions that run in
Python workers are sent to them by value, so executors need numpy and PyArrow
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

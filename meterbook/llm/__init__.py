"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents; ``jobs`` applies
them to the tables of a folder. The package travels with its tasks by value, so
executors need PySpark, numpy and pyarrow but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

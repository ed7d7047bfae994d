"""Operators that prepare text for training language models: filtering, deduplication, mixing and packing.

All operators take and return DataFrames. Intermediate results shared by several steps are
checkpointed to `spark.checkpoint.dir`, so losing an executor recomputes at most one step. See
`README.md` in this package for a description of each operator and how it handles edge cases.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn raw documents, pages and embeddings into language-model training data.

Spark partitions and shuffles the data; within a task, NumPy processes one bounded batch at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

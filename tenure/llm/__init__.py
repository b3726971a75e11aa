"""Prepare text and embeddings for language-model training: filter, deduplicate, score, mix and pack.

Each operator takes and returns DataFrames; `jobs` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

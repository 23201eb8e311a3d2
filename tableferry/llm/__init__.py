"""Prepare text corpora for training language models: extract, filter, deduplicate, decontaminate, format and pack.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

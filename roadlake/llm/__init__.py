"""Prepare a text corpus for training language models: filter, deduplicate, mix, search, count and pack.

The operators take documents with `doc_id` and `text` columns. They read only the columns they
specify, so other columns can have any name. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

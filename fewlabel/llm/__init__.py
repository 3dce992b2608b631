"""Preparing text corpora for language-model training.

Each module holds one operator that works on a table of documents (or of
vectors, or of web pages) of any size; ``queries`` applies them to a folder of
tables. Nothing else in the library imports this package.

Functions that run inside tasks are sent to the executors by value, so the
executors need the third-party libraries only, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

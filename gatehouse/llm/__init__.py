"""Operators that prepare a corpus of documents for training language models.

Operators take and return DataFrames. Documents have the columns `doc_id` and `text`; `queries` applies each
operator to the tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so executors need numpy, pyarrow and xxhash but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

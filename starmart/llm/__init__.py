"""Corpus preparation for language model training: filtering, deduplication, tokenisation and vector search.

All text operators follow the same convention: they return the input rows and columns with result columns
added. A result column overwrites an input column of the same name, and all other columns pass through unchanged,
regardless of name. Empty input gives empty output. Offsets are zero-based code point positions, end exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for training language models.

Unless documented otherwise, operators read only the `doc_id` and `text` columns and ignore all
others, regardless of name. Null text is treated as an empty string. IDs need not be unique: rows
with null or duplicate IDs each get their own result. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Operators that add columns overwrite existing columns of the same
name and preserve all others. Null text is treated as an empty string, and empty input produces an empty result.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

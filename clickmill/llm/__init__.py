"""Operators that turn a raw text corpus into training data for language models.

Operators read the ``doc_id`` and ``text`` columns; other columns may have any name. Null text is
treated as empty, texts are always processed in full, and empty input produces empty output. Each
operator's docstring describes how it handles null ids and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

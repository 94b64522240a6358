"""Operators that turn a crawl into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an operator
preserves all input rows and columns, overwriting columns that share a name with its outputs. Empty input produces
empty output. Texts are never truncated or split across rows, so the longest text must fit in a task's memory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

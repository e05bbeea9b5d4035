"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` (bigint) and ``text`` columns. Each operator reads only the
columns it specifies, so extra columns are safe regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

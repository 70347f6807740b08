"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text` columns. Operators read only the columns they reference,
so additional columns may have any name. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

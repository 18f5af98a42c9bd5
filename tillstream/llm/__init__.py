"""Operators that turn a corpus of documents into training data for language models.

They read the columns ``doc_id`` and ``text``, and some read ``source``. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's Python helpers by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

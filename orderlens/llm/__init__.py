"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; some operators also read ``lang`` or
``source``. All of these are nullable, and ids need not be unique. Other columns are ignored
regardless of name, and functions that filter documents pass them through unchanged.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

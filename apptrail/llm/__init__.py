"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators take a DataFrame of documents with an integer ``doc_id``
column and a ``text`` column, and follow the input rules of ``corpus.documents``.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

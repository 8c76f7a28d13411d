"""Prepare text for training language models: filter, deduplicate, mix, tokenize and pack it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
select only the columns they need, so extra input columns cannot cause name collisions. ``queries``
runs each operator on the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors need NumPy, PyArrow and tokenizers installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

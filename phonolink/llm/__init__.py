"""Prepare text corpora for language model training: scanning, deduplication, search and sequence packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Each row is one document,
null text is treated as empty, and additional columns may have any name. Nothing else in the library depends on
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

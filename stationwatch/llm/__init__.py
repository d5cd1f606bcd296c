"""Prepare web pages and documents as training data for language models.

Operators take ``docs`` (doc_id, text) or ``pages`` (page_id, url, html). Each reads only its required
columns and returns only its own output columns, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

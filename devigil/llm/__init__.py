"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` column and a string `text` column. All other columns are
ignored, regardless of name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

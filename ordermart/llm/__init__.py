"""Operators that turn a text corpus into training data for language models.

Input documents have a long `doc_id` and a string `text` column. See README.md in this folder for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

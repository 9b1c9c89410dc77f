"""Operators that turn a raw text corpus into training data for language models.

Operators that evaluate each text independently are column functions, so they need no shuffle and
cannot cause column name collisions. Those that compare documents read the columns `doc_id` and
`text`, and return narrow tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

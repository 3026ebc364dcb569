"""Operators that prepare a text corpus for training language models.

Nothing else in Carrel imports this package. See `corpus` for how all operators handle edge cases.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need Carrel installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only the columns listed in its docstring, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

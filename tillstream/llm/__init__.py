"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with task closures and executors needn't install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

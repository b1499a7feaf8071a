"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors only need the third-party dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

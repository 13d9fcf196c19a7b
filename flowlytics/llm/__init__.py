"""Operators that turn a raw corpus into training data for language models.

Every operator is a DataFrame transformation; ``queries`` applies them to the tables in a directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

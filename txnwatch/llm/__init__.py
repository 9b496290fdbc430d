"""Prepare a text corpus for language-model training: filter, deduplicate, pack and store it.

Each module implements one DataFrame transformation, and `queries` applies them to the tables in a
source directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

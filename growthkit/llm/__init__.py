"""Operators that prepare web text for training language models.

Each module holds one operator: a general DataFrame function and a thin job
``(spark, folder)`` that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so workers need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

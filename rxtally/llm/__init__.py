"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Operators that evaluate documents or pages return one row per input row, so duplicates are preserved and an empty
DataFrame produces an empty result. Their `carry` argument lists the passthrough columns and defaults to the ID.
Passthrough columns may have any name, but are overwritten by a result column of the same name. Other columns are never
read. IDs may be null or duplicated, and texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy, PyArrow and xxhash installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

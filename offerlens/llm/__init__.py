"""Operators that prepare text corpora for language-model training.

The functions that run inside tasks are shipped with them, so executors do
not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

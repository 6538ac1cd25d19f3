"""Operators that prepare text corpora for language-model training.

Functions of this package that run inside tasks are sent to the Python
workers by value, so executors need the third-party libraries they use but no
installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn raw documents, web pages and vectors into language-model training data.

Each module defines one operator, and ``plans`` applies them to a folder of tables. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

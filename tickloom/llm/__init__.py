"""Operators that turn a web crawl into training text. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a string ``text``. Operators that return their input rows pass
all other columns through unchanged, but overwrite any column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

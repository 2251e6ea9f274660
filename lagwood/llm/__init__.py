"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Unless documented otherwise, operators read
the ``doc_id`` and ``text`` columns, and output columns overwrite existing ones of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

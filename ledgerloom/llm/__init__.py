"""Text corpus preprocessing for language model training.

Operators take DataFrames; ``jobs`` runs them on a directory of tables, and ``python -m ledgerloom.llm --help`` lists
the jobs. Documents require the columns ``doc_id`` and ``text``. Other columns are ignored regardless of their names,
and operators that return a ``document`` column pass the full input row through in it.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need dependencies such as NumPy and Arrow, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preparation for language models: filtering, deduplication, search, formatting and packing.

Operators take DataFrames with ``doc_id`` and ``text`` unless documented otherwise. Other columns
are ignored or passed through, regardless of name; an output column replaces any input column of
the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

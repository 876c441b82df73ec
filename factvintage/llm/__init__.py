"""Training corpus preparation: text extraction, filtering, deduplication, mixing and packing.

Operators read documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, null IDs sort last, each input row produces one output
row, and empty input produces empty output. Extra input columns never collide with an operator's
intermediate columns; an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

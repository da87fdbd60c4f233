"""Text preprocessing for language model training: filtering, deduplication, scans, formatting and mixing.

Operators read ``doc_id`` and ``text``. Every row is treated as a document, even if its id is null or duplicated.
Columns added by an operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

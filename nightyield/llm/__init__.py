"""Text preprocessing for language model training: filtering, deduplication, redaction, packing and sharding.

Most modules start with a ready-to-run job that takes a session and a directory containing ``documents.parquet``.
Unless an operator states otherwise, ``documents`` is any DataFrame with an integer ``doc_id`` and a ``text`` column.
Text offsets are zero-based and measured in code points, and end offsets are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Corpus preparation for language model training: scanning, deduplication, filtering, tokenization and scoring.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- The output has one row per input row, so empty input gives empty output.
- Null text is treated as empty, and text is never truncated.
- Rows with the same id and text are treated as one document and get the same result.
- Documents are ordered by id, nulls last. Different texts with the same id are ordered by hash.
- Extra columns are ignored regardless of name. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

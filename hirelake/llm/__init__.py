"""Prepare a text corpus for LLM training: filtering, deduplication, sharding and packing.

Operators take *documents*, a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, all operators follow these rules:

- Null text is treated as empty, and text of any length is processed without truncation.
- Every input row has a result, even if its ``doc_id`` is null or duplicated. When documents are
  ranked, null ``doc_id`` values sort last.
- Extra columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preprocessing for language model training: filtering, deduplication, scoring and mixing.

The operators take documents with ``doc_id`` and ``text`` columns; some also need ``lang`` or
``source``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated. Invalid UTF-8 bytes are decoded as
  the replacement character.
- There is one output row per input row. IDs may be null or duplicated: rows are identified by ID
  and text together, and rows that match on both get the same result.
- Other columns never affect a result, regardless of their names. Functions that return documents
  pass them through.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

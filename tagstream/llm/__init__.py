"""Text preparation for language-model training: filtering, deduplication, scoring, tokenization.

Nothing else in the library depends on this package. Its operators follow these conventions:

- A document is identified by ``(doc_id, text)``. Rows that match on both get the same result,
  and a null ``doc_id`` is treated like any other ID.
- Input columns are passed through, unless overwritten by a result column of the same name.
- Empty input produces an empty table with the usual output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language model training.

Operators take `documents` with `doc_id` and `text` columns. Unless documented otherwise:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Rows with a null `doc_id` are ignored. Rows are deduplicated by `doc_id`, keeping the row whose
  text sorts last.
- Other columns are ignored regardless of name, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

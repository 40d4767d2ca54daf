"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenization.

Nothing else in Tillhouse depends on this package. Its operators follow these conventions:

- They select only the columns they need, so extra input columns never cause name collisions.
- Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the maximum values.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Intermediate results are written to the shared checkpoint directory, so losing an executor reruns only its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

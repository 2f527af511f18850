"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with ``doc_id`` and ``text``, plus ``source`` for some operators. All
operators follow these conventions and document any additional ones:

- Null text is treated as empty, and long texts are never truncated.
- ``doc_id`` may be null or duplicated. Rows with the same id and text each get the same result.
- Other columns pass through or are ignored. Output columns overwrite those of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

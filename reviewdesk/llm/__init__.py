"""Operators that prepare a text corpus for training language models.

Each takes ``docs``, a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, all operators handle edge cases the same way:

- Null text is treated as empty, and long texts are never truncated.
- Every row is a separate document with its own result, even if its id is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Reports drop them; filters and text transforms preserve them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

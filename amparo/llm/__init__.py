"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents, with at least ``doc_id`` and ``text``, and share these rules:

* Null text is treated as empty, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* Output columns overwrite input columns of the same name. No other column names are reserved.

Each operator's docstring describes how it handles other nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

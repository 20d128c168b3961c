"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. All operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* IDs may be null or duplicated. Rows with the same ID and text get the same result.
* Extra columns never affect an operator's result, whatever their names. When an operator passes
  input columns through, its output columns overwrite any with the same name.
* An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

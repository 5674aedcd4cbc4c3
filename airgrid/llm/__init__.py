"""Text preprocessing for language model training. Nothing else in the library imports this package.

The operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``, and add columns, returning one
output row per input row. Other columns pass through, unless an added column of the same name overwrites them.
Each operator documents how it handles nulls, ties and duplicate rows. Empty input produces empty output.

Documents are never split or truncated. Tasks process batches of about a megabyte of text, or a single longer document,
and intermediate arrays can use up to about fifty times the batch size. No operator changes the session configuration.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

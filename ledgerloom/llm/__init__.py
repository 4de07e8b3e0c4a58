"""Text preprocessing for language-model training: filtering, deduplication, redaction, mixing and tokenization.

Documents are rows with an integer `doc_id` and a `text`. All operators treat null text as empty and return an empty
result for empty input. Other columns pass through unless the operator outputs a column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

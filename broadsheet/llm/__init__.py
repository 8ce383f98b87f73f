"""Operators that turn raw documents, pages, chats and embeddings into training data for language models.

All operators process text of any length without truncation and return an empty result for empty input. Intermediate
tables are materialized to the cluster's shared directory, so losing an executor only reruns its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

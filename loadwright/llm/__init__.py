"""Training data preparation for language models: filtering, deduplication, mixing and tokenization.

Operators take a documents DataFrame with a BIGINT `doc_id` and a STRING `text`. Both are nullable,
and duplicate ids and rows are allowed. Empty input produces empty output. Operators that pass input
columns through overwrite any that share a name with an output column and preserve the rest.

Nothing else in loadwright depends on this package. Its code is pickled by value and shipped with
the tasks, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

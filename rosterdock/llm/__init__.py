"""Prepare a text corpus for training language models: filter, deduplicate, score, mix, shard and tokenize it.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value, so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

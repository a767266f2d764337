"""LLM training data preparation: filtering, deduplication, mixing, tokenisation and archiving."""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Corpus preparation for language models: cleaning, deduplication, scoring, mixing and packing of documents."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors by value, so these need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

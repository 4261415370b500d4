"""Operators for preparing training data: sharding, near duplicates, text
extraction, similarity joins, toxicity, repeated spans, tokenising, quality,
mixing and exact search.  Nothing else in the library imports this package."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so it need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

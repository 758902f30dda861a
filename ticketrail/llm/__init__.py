"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and formatting."""

from pyspark import cloudpickle

import ticketrail

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(ticketrail)

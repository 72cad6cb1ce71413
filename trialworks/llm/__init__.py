"""Preparing text corpora for language-model training: extraction, filters, de-duplication, tokens, packing.

The functions that run in tasks are sent along with each job, so executors
need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

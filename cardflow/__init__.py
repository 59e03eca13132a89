"""cardflow: card-transaction analytics on Spark.

Ingests JSON transactions from files and message topics, sets malformed
records aside, counts activity per account in event-time windows, flags
accounts where a tiny payment is directly followed by a large one, and
resumes streaming jobs from checkpoints.  Every operator is a plain
``DataFrame -> DataFrame`` transform built from Spark's own expressions, so
Catalyst plans it and the same code serves batch and streaming input.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (mapInPandas, applyInPandasWithState)
# are shipped by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["defaults"]

"""Preparing text corpora for training: deduplication, filtering, mixing, packing and search.

Every operator takes DataFrames and names its id and text columns as
arguments.  Ready-made queries over a folder of tables are in ``queries``.
"""

import sys

from pyspark import cloudpickle

# The functions that tasks run travel with the job, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

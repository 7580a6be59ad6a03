"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
``trackside.llm.jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

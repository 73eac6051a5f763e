"""Jobs that turn a raw text corpus into training data.

Scoring, near-duplicate and repeated-passage removal, benchmark decontamination, source mixing, sharding,
secret and licence scans, web archives and vector search. Every operator takes and returns DataFrames;
``jobs`` binds them to the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text corpora for language-model training.

Language identification, exact and near-duplicate removal, personal-data and
secret detection, benchmark decontamination, source mixing, web-archive
fixity, token counts and chat formatting, each as Spark jobs over whole
tables.  ``queries`` applies each one to the tables of a folder.

Functions that run inside tasks are sent to executors by value, so executors
need PySpark, pyarrow, pandas and numpy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

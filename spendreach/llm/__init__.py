"""Preparing text corpora for language-model training.

``extraction``       main-text extraction from web pages
``language``         language identification
``licenses``         licence detection
``quality``          a co-trained quality classifier
``toxicity``         toxicity scoring
``simhash``          near-duplicate detection
``decontamination``  detecting and removing benchmark passages
``hamming_search``   exact nearest-neighbour search over binary codes
``mixing``           mixing sources to target weights
``sharding``         stable, weighted shard assignment
``jobs``             jobs that run these operators on a directory of tables

Operators take and return DataFrames. Those that add columns overwrite input columns with the same
names and pass all other columns through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

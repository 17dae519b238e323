"""Operators for preparing language-model training text: scoring, filtering, deduplication, packing and sharding.

Nothing else in the library imports this subpackage. Operators take DataFrames and return DataFrames;
``jobs.py`` applies each to the tables of an input folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

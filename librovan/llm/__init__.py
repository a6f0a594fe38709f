"""Operators that turn raw text collections into training data for language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.  Nothing outside this subpackage imports it.
"""

import librovan
from pyspark import cloudpickle

# Task code travels with each job, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(librovan)

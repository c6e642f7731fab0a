"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

Operators take DataFrames and read only the columns they reference, so extra columns never cause
name collisions. Filters preserve all columns of the retained rows. Throughout the package, null
text is treated as an empty string and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

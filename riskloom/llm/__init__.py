"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenisation and search.

Document operators read the columns `doc_id` (an integer) and `text`. Operators that return their input rows preserve
all other columns, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

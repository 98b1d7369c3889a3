"""Corpus preparation for language model training: filtering, deduplication, redaction and mixing.

Every operator is a function from DataFrames to DataFrames. Documents have the columns `doc_id` and
`text`; `queries` applies each operator to the tables in a data directory. The rest of the library does
not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

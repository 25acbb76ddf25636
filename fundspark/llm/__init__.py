"""Text corpus preparation for language-model training: extraction, filtering, dedup and encoding.

The operators take and return DataFrames. `queries` applies each to its table in a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

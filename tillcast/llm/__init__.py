"""Text corpus preprocessing for language model training.

Each operator has its own module and works on DataFrames; `jobs` applies them to stored tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Demand models implemented as `pyspark.ml` estimators.

A backtest fits the same model to many overlapping training sets. These estimators use Spark to aggregate
rows into additive statistics for all sets in a few shared passes, then fit each model from those statistics.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, pandas and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

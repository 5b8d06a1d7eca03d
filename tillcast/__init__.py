"""Sales reports and hourly demand forecasts for a restaurant chain, built on Apache Spark.

Package layers, lowest first: `functions` provides column expressions, `operators` provides DataFrame
transformations, `models` provides `pyspark.ml` estimators, `sources` handles storage I/O, and `plans`
and `streaming` contain the jobs that combine them.
"""

__version__ = "0.1.0"

"""Column expressions that use only Spark built-ins and never raise on malformed input in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, regardless of downstream filters.

    Catalyst's predicate pushdown inlines a projected expression into the filter, which repeats a parse
    for every reference. Such filters are not pushed below a generator. Use with `withColumn`.
    """
    return F.explode(F.array(expr))

"""Column profiling for raw order lines."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.profile import (
    column_types,
    distinct_estimates,
    missing_counts,
    profile,
)
from tillcast.schema import ORDER_LINES
from tillcast.sources.sinks import publish_report
from tillcast.sources.tables import read_as_found, read_table
from tillcast.sources.workspace import resolve_output_folder


def order_line_profile_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Report the type, count, mean, standard deviation, min, max and quartiles of each numeric and string column.

    The full schema, including timestamp columns, is written to `order_line_schema`. With `infer_schema`, the
    files are profiled using their own schema, with all their columns and, for CSV, inferred types.
    """
    lines = (read_as_found if infer_schema else read_table)(spark, source, ORDER_LINES)
    publish_report(
        column_types(lines), resolve_output_folder(spark, output), "order_line_schema"
    )
    return publish_report(profile(lines), output, "order_line_profile")


def missing_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count null or NaN values in each column except `order_time`."""
    return missing_counts(
        read_table(spark, source, ORDER_LINES), exclude=["order_time"]
    )


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate distinct count of each column."""
    return distinct_estimates(read_table(spark, source, ORDER_LINES))

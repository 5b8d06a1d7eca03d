"""Full-overwrite sinks. Each result has its own named folder, which a rerun replaces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.csv_files import write_csv
from tillcast.sources.files import join_path
from tillcast.sources.workspace import materialize


def publish_report(
    report: DataFrame, output: str | None, name: str, order: Sequence[str] = ()
) -> DataFrame:
    """Return a report, first writing it as CSV to `output/name` if `output` is set.

    The report is materialized before writing, so the CSV and the returned DataFrame share one computation.
    """
    if output:
        materialized = materialize(
            report.withColumn("_place", F.monotonically_increasing_id())
        )
        report = materialized.orderBy(*order, "_place").drop("_place")
        write_csv(report, join_path(output, name))
    return report


def write_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(location)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(location)
        .selectExpr(*_quote_identifiers(df.columns))
    )


def clustered(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Adaptive execution splits skewed partitions."""
    return df.hint("rebalance", *partition_by)


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]

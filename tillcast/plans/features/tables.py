"""Feature tables: hourly measures with calendar columns and lags of 1, 3 and 5 rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.features import (
    SALE_MONTH,
    feature_table,
    hourly_rollup,
    store_features_by_month,
    store_hour_sums,
)
from tillcast.schema import HOUR, HOURLY_HISTORY, ORDER_LINES, STORE, feature_columns
from tillcast.sources import files
from tillcast.sources.csv_files import read_features, write_csv
from tillcast.sources.progress import BuildLog
from tillcast.sources.snapshots import SnapshotTable
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import (
    materialize,
    resolve_output_folder,
    release_materialized,
)

CHAIN_FEATURES = "hourly_features"


def hourly_feature_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dialect: str = "day_first",
    lag_restart: str = "month_of_year",
) -> DataFrame:
    """Export the chain-wide 48-column feature table as CSV to `hourly_features`, and return it.

    By default, a month's first lags come from the same month of the previous year; `lag_restart="month"`
    resets the lags to 0 at the start of every month.
    """
    path = files.join_path(resolve_output_folder(spark, output), CHAIN_FEATURES)
    hourly_totals = hourly_rollup(
        read_table(spark, source, ORDER_LINES), dialect=dialect
    )
    write_csv(feature_table(hourly_totals, restart=lag_restart), path)
    return read_features(spark, path)


def store_feature_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: Sequence[str] = (),
    months_per_commit: int = 12,
    dialect: str = "day_first",
) -> DataFrame:
    """Build `store_features`, the per-store feature table, partitioned by year and month.

    Lags do not cross months, so each month can be built independently. Pass `months` (e.g. `2024-03`) to rebuild
    only those partitions; any that no longer have order lines are dropped. A full build commits months in batches
    and logs them in `store_features_builds`, so an interrupted build resumes on the next run.
    """
    folder = resolve_output_folder(spark, output)
    year_and_month = F.substring(F.col(HOUR).cast("string"), 1, 7)
    table = SnapshotTable(
        spark,
        files.join_path(folder, "store_features"),
        feature_columns(STORE),
        year_and_month,
    )
    hourly_totals = store_hour_sums(read_table(spark, source, ORDER_LINES), dialect)
    month = F.col(SALE_MONTH)
    if months:
        table.replace_partitions(
            store_features_by_month(hourly_totals.filter(month.isin(*months))), months
        )
        return table.read()

    build_log = BuildLog(spark, files.join_path(folder, "store_features_builds"))
    completed = build_log.done()
    # Partition by year and sort by month so that each commit can skip most data from other months.
    remaining = hourly_totals.filter(~month.isin(completed)).withColumn(
        "year", F.substring(month, 1, 4)
    )
    remaining = materialize(
        remaining.sortWithinPartitions("year", month), partition_by=["year"]
    )
    pending_months = sorted(
        {
            *table.partitions(),
            *(name for (name,) in remaining.select(month).distinct().collect()),
        }
        - {*completed}
    )
    for start in range(0, len(pending_months), months_per_commit):
        batch_months = pending_months[start : start + months_per_commit]
        batch_df = remaining.filter(
            F.col("year").isin([name[:4] for name in batch_months])
            & month.isin(batch_months)
        )
        table.replace_partitions(store_features_by_month(batch_df), batch_months)
        build_log.record(batch_months)
    build_log.finish()
    release_materialized(remaining)
    return table.read()


def feature_file_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the hourly history and its features as CSV to `history_features`, then read it back."""
    path = files.join_path(resolve_output_folder(spark, output), "history_features")
    write_csv(
        feature_table(read_table(spark, source, HOURLY_HISTORY), by=[STORE]), path
    )
    return read_features(spark, path, STORE)

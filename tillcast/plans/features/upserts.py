"""Jobs that upsert new order lines into hourly tables, rewriting only the affected month partitions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.amounts import cents_to_money
from tillcast.operators.features import hourly_rollup, with_lags
from tillcast.operators.lines import (
    CENTS,
    SALE_DATE,
    UNITS,
    sum_by_sale_hour,
    with_amounts,
)
from tillcast.operators.upserts import (
    ACTION,
    STORE_HOUR,
    add_and_relag,
    replace_and_label,
)
from tillcast.schema import (
    HOURLY_HISTORY,
    ORDER_LINES,
    SALES,
    STORE,
    TARGET,
    TOTALS,
    hourly_column_types,
    lag_names,
)
from tillcast.sources.files import join_path
from tillcast.sources.snapshots import Batch, monthly_table
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import (
    materialize,
    resolve_output_folder,
    release_materialized,
)
from tillcast.streaming.runner import process_new_files


def hourly_history_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dialect: str = "day_first",
) -> DataFrame:
    """Aggregate order lines by store and hour, and upsert them into `merged_history`.

    The first run initialises the table from the hourly history. On a key match, the new row replaces the
    entire stored row. `action` records whether a row was `kept`, `inserted` or `replaced`.
    """
    schema = {**HOURLY_HISTORY.columns, ACTION: "string"}
    table = monthly_table(
        spark, join_path(resolve_output_folder(spark, output), "merged_history"), schema
    )
    if not table.snapshot().version:
        table.replace(
            read_table(spark, source, HOURLY_HISTORY).withColumn(ACTION, F.lit("kept"))
        )
    hourly_totals = hourly_rollup(
        read_table(spark, source, ORDER_LINES), [STORE], dialect
    )
    table.merge(hourly_totals, partial(replace_and_label, keys=STORE_HOUR))
    return table.read()


def late_line_feature_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dialect: str = "day_first",
) -> DataFrame:
    """Build `repaired_features` from lines received by their sale date, then merge in late-arriving lines.

    A late line changes its own hour and the lags of subsequent rows. `action` records whether the last merge of
    a row's month `inserted` it, `updated` it or left it `unchanged`. A rerun merges all files not yet
    processed, regardless of when their lines were received.
    """
    folder = resolve_output_folder(spark, output)
    schema = {
        **hourly_column_types(*STORE_HOUR, *TOTALS, *lag_names(TOTALS)),
        ACTION: "string",
    }
    table = monthly_table(spark, join_path(folder, "repaired_features"), schema)
    agg_exprs = [F.sum(UNITS).alias(TARGET), cents_to_money(F.sum(CENTS)).alias(SALES)]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        snapshot = table.snapshot()
        build_batch = Batch(f"{batch.feed}-build", batch.number)
        if snapshot.includes(batch):
            return
        lines = with_amounts(batch_df).withColumn(
            "arrival_day", F.col("received_at").cast("date")
        )
        late = totals = materialize(
            sum_by_sale_hour(
                lines, [STORE, "arrival_day"], dialect, units=UNITS, cents=CENTS
            )
        )
        # After the initial build's batch, all lines count as late, even those received on their sale date.
        if not snapshot.version or snapshot.includes(build_batch):
            is_on_time = (F.col("arrival_day") <= F.col(SALE_DATE)).eqNullSafe(True)
            on_time = totals.filter(is_on_time).groupBy(*STORE_HOUR).agg(*agg_exprs)
            late = totals.filter(~is_on_time)
            table.replace(
                with_lags(on_time, TOTALS).withColumn(ACTION, F.lit("unchanged")),
                build_batch,
            )
        table.merge(
            late.groupBy(*STORE_HOUR).agg(*agg_exprs), add_and_relag, batch, cache=False
        )
        release_materialized(totals)

    process_new_files(
        spark,
        "repaired_features",
        folder,
        source,
        ORDER_LINES.needing("received_at"),
        process_batch,
    )
    return table.read()

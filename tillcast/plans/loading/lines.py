"""Jobs that build the cleaned order line tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.functions.amounts import cents_to_money
from tillcast.functions.dates import timestamp_ntz_literal
from tillcast.functions.lists import split_items
from tillcast.operators.features import with_calendar
from tillcast.operators.lines import (
    CENTS,
    SALE_TIME,
    UNITS,
    has_valid_time,
    sale_time_error_reason,
    with_amounts,
    with_sale_time,
)
from tillcast.operators.ordering import build_time_range_filters
from tillcast.operators.upserts import (
    DELIVERIES,
    MergeRule,
    with_delivery_count,
    get_latest_versions,
)
from tillcast.schema import CATEGORY, INGREDIENTS, ORDER_LINES, SIZE, STORE
from tillcast.sources.files import join_path
from tillcast.sources.sinks import clustered, write_table
from tillcast.sources.snapshots import Batch, SnapshotTable
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import (
    materialized_slices,
    resolve_output_folder,
    release_materialized,
)
from tillcast.streaming.runner import process_new_files

# Versioning order lines requires the line ID and the arrival time of each record.
DELIVERED_LINES = ORDER_LINES.needing("line_id", "received_at")


def typed_order_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dialect: str = "day_first",
) -> DataFrame:
    """Parse order lines into exact amounts, a sale timestamp, calendar columns and an ingredient array.

    Overwrites `typed_lines`, partitioned by sale year and month. Raw lines without a valid sale time overwrite
    `untimed_lines`, with the reason in `problem`. `line_id` is null if the source files lack that column.
    """
    output_dir = resolve_output_folder(spark, output)
    lines = read_table(spark, source, ORDER_LINES)
    error_reason = sale_time_error_reason(has_valid_time(), dialect)
    invalid_df = lines.withColumn("problem", error_reason).filter(
        F.isnotnull("problem")
    )
    typed_df = with_calendar(
        with_amounts(with_sale_time(lines, dialect)), SALE_TIME
    ).select(
        (
            "line_id"
            if "line_id" in lines.columns
            else F.lit(None).cast("bigint").alias("line_id")
        ),
        STORE,
        SALE_TIME,
        "day_of_week",
        "month",
        "hour",
        F.col(UNITS).alias("quantity"),
        cents_to_money(CENTS, "decimal(10,2)").alias("total_price"),
        SIZE,
        CATEGORY,
        F.col(INGREDIENTS).alias("ingredients"),
        F.year(SALE_TIME).alias("year"),
    )
    # Split the ingredients after the shuffle, since the string is smaller than the array.
    clustered_df = clustered(typed_df, "year", "month").withColumn(
        "ingredients", split_items("ingredients")
    )
    writes = {
        "typed": lambda: write_table(
            clustered_df, join_path(output_dir, "typed_lines"), ["year", "month"]
        ),
        "untimed": lambda: write_table(
            invalid_df, join_path(output_dir, "untimed_lines")
        ),
    }
    return run_concurrently(spark, writes)["typed"].drop("year")


def latest_line_upsert(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the latest version of each line into `current_lines`, removing duplicates and applying corrections.

    Each run reads the unprocessed files in `source`, regardless of how old their records are, and merges
    them in `batches` slices by arrival time. Multiple sources can write to the same table.
    """
    output_dir = resolve_output_folder(spark, output)
    table = line_versions_table(spark, join_path(output_dir, "current_lines"))

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        snapshot = table.snapshot()
        if snapshot.includes(batch):
            return
        # An interrupted batch is replayed with the same rows, so resume from its high-water mark.
        started = Batch(f"{batch.feed}-begun", batch.number)
        if snapshot.includes(started):
            batch_df = batch_df.filter(
                F.col("received_at")
                > timestamp_ntz_literal(snapshot.mark(started.feed))
            )
        slice_filters = build_time_range_filters(batch_df, "received_at", batches)
        # Materialize the slices: a merge makes several passes, and each would scan the whole micro-batch.
        with materialized_slices(batch_df, list(slice_filters.values())) as slice_dfs:
            for end, slice_df in zip(slice_filters, slice_dfs):
                marker = (
                    batch
                    if end == max(slice_filters)
                    else None if table.snapshot().includes(started) else started
                )
                table.append(
                    get_latest_versions(with_delivery_count(slice_df)),
                    marker,
                    {started.feed: end},
                )
                release_materialized(slice_df)

    process_new_files(
        spark, "current_lines", output_dir, source, DELIVERED_LINES, upsert_batch
    )
    nan_to_null = {
        name: F.nanvl(name, F.lit(None)) for name in ("quantity", "total_price")
    }
    return table.read().withColumns(nan_to_null)


def line_versions_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table holding the latest version of each line, partitioned into ranges of 2 ** 26 IDs.

    IDs beyond 2 ** 42 are assumed to be non-sequential and use wider ranges to limit the partition count.
    """
    is_sequential = "abs(double(line_id)) < pow(2, 42)"
    shift_bits = f"int(if({is_sequential}, 26, log2(abs(double(line_id))) - 6))"
    partition_key = F.expr(
        f"shiftleft(shiftright(line_id, {shift_bits}), {shift_bits})"
    )
    shuffle_key = F.expr(f"if({is_sequential}, shiftright(line_id, 16), 0)")
    schema = {**ORDER_LINES.columns, DELIVERIES: "bigint"}
    return SnapshotTable(
        spark,
        path,
        schema,
        partition_key,
        MergeRule("last_delivery", ("line_id",)),
        shuffle_key,
    )

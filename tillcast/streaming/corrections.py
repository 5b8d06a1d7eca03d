"""Incrementally update sales shares as tills resend and correct order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.lines import CENTS, UNITS, with_amounts
from tillcast.operators.mix import compute_sales_shares, sum_by
from tillcast.operators.upserts import (
    add_rows,
    with_delivery_count,
    upsert_latest_versions,
    get_latest_versions,
)
from tillcast.plans.loading.lines import DELIVERED_LINES, line_versions_table
from tillcast.schema import MONEY, PRODUCT
from tillcast.sources.snapshots import Batch, SnapshotTable
from tillcast.sources.workspace import materialized
from tillcast.streaming.runner import Pace, StreamRun

_PRODUCT_COLUMNS = dict.fromkeys(PRODUCT, "string")

# The counts distinguish a sum of 0 from a sum of nulls, and identify groups with no remaining lines.
_TOTALS_COLUMNS = _PRODUCT_COLUMNS | dict.fromkeys(
    ("lines", UNITS, "with_units", CENTS, "with_cents"), "bigint"
)
_SHARE_COLUMNS = _PRODUCT_COLUMNS | {
    "total_income": MONEY,
    "income_pct": "decimal(20,2)",
    "quantity": "bigint",
    "quantity_pct": "decimal(20,2)",
}


def corrected_share_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Publish category and size shares to `live_shares` after every batch, using each line's latest version.

    Each batch retracts its lines' previous contributions and adds the current ones, so updating the shares
    never requires a full scan of the lines.
    """
    run = StreamRun(spark, "live_shares", output, trigger_config)
    lines_table = line_versions_table(spark, run.path("share_lines"))
    totals_table = SnapshotTable(spark, run.path("share_tallies"), _TOTALS_COLUMNS)
    shares_table = SnapshotTable(spark, run.path(run.name), _SHARE_COLUMNS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not all(
            table.snapshot().includes(batch) for table in (totals_table, lines_table)
        ):
            staged_layer = lines_table.write_draft(
                get_latest_versions(with_delivery_count(batch_df))
            )
            updates_df = lines_table.read_draft(staged_layer)
            # Commit the totals first: if the batch is replayed, the previous versions must still be in the table.
            with materialized(
                lines_table.read_around(updates_df, "line_id")
            ) as previous_df:
                delta_df = _compute_signed_totals(
                    upsert_latest_versions(previous_df, updates_df, one_per_key=True), 1
                ).unionByName(_compute_signed_totals(previous_df, -1))
                totals_table.merge(delta_df, _merge_totals, batch)
            lines_table.append(staged_layer, batch)
        shares_table.replace(_compute_shares(totals_table.read()), batch)

    run.each_batch(run.read(source, DELIVERED_LINES), process_batch)
    return shares_table.read()


def _compute_signed_totals(lines_df: DataFrame, sign: int) -> DataFrame:
    sums = {name: F.zeroifnull(name) * sign for name in (UNITS, CENTS)}
    counts = {
        f"with_{name}": F.isnotnull(name).cast("int") * sign for name in (UNITS, CENTS)
    }
    return sum_by(with_amounts(lines_df), PRODUCT, lines=F.lit(sign), **sums, **counts)


def _merge_totals(stored: DataFrame, change: DataFrame) -> DataFrame:
    return add_rows(stored, change, PRODUCT).filter(F.col("lines") > 0)


def _compute_shares(totals_df: DataFrame) -> DataFrame:
    nullable_sums = {
        name: F.when(F.col(f"with_{name}") > 0, F.col(name)) for name in (UNITS, CENTS)
    }
    return compute_sales_shares(totals_df.withColumns(nullable_sums), PRODUCT)

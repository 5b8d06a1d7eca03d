"""Unified sales table for order lines from the till and upload channels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.functions.amounts import cents_to_money
from tillcast.operators.features import with_calendar
from tillcast.operators.lines import (
    CENTS,
    SALE_DATE,
    SALE_TIME,
    UNITS,
    has_valid_time,
    sale_time_error_reason,
    with_amounts,
    with_sale_time,
)
from tillcast.operators.mix import sum_by
from tillcast.operators.uploads import (
    accepted_lines,
    deduplicate_uploads,
    parse_uploads,
    rejected_records,
)
from tillcast.operators.upserts import (
    DELIVERIES,
    with_delivery_count,
    get_latest_versions,
)
from tillcast.plans.loading.lines import DELIVERED_LINES
from tillcast.schema import ORDER_FILES, SALES, STORE, TARGET
from tillcast.sources.files import join_path
from tillcast.sources.sinks import write_table
from tillcast.sources.snapshots import monthly_table
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import (
    materialize,
    resolve_output_folder,
    release_materialized,
)

_RAW_TIME_COLUMNS = ("order_date", "order_time")


def all_channel_sales_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dialect: str = "day_first",
) -> DataFrame:
    """Load both channels into `all_sales`, deduplicating resent lines and files, and return daily store totals.

    `channel` identifies a row's origin: `till` with a `line_id`, or `upload` with a `file_id` and `line_no`. Each run
    is a full refresh, published atomically. Invalid upload records are quarantined in `rejected_uploads`. Lines
    without a valid sale time are quarantined in `untimed_sales` and reported under a null date.
    """
    output_dir = resolve_output_folder(spark, output)
    till_lines = get_latest_versions(
        with_delivery_count(read_table(spark, source, DELIVERED_LINES))
    ).drop(DELIVERIES)
    upload_records = materialize(
        parse_uploads(deduplicate_uploads(read_table(spark, source, ORDER_FILES)))
    )
    lines = till_lines.withColumn("channel", F.lit("till")).unionByName(
        accepted_lines(upload_records).withColumn("channel", F.lit("upload")),
        allowMissingColumns=True,
    )
    exact_amounts = {
        "quantity": F.col(UNITS),
        "total_price": cents_to_money(CENTS, "decimal(10,2)"),
    }
    lines = with_amounts(lines).withColumns(exact_amounts).drop(UNITS, CENTS)

    unparsed_time_cols = {
        name: F.when(F.isnull(SALE_TIME), F.col(name)) for name in _RAW_TIME_COLUMNS
    }
    sales = with_sale_time(lines, dialect, keep_untimed=True).withColumns(
        unparsed_time_cols
    )
    add_calendar = partial(with_calendar, timestamp=SALE_TIME)
    schema = dict(add_calendar(sales).drop(*_RAW_TIME_COLUMNS).dtypes)
    sale_date = F.col(SALE_TIME).cast("date")
    # Distribute lines with a null date by a hash of their source IDs to avoid skewing a single task.
    shuffle_key = F.coalesce(
        F.unix_date(sale_date), F.hash("line_id", "file_id", "line_no")
    )
    table = monthly_table(
        spark, join_path(output_dir, "all_sales"), schema, SALE_TIME, grain=shuffle_key
    )

    # Stage all lines in one pass. Those with a null sale time are read back for quarantine and never published.
    valid_draft, invalid_draft = table.write_draft(
        sales, add_calendar
    ).split_off_nulls()
    error_reason = sale_time_error_reason(has_valid_time(), dialect)
    invalid_df = table.read_draft(invalid_draft).select(
        *lines.columns, error_reason.alias("problem")
    )
    quarantine_writes = {
        "untimed": lambda: write_table(
            invalid_df, join_path(output_dir, "untimed_sales")
        ),
        "rejected": lambda: write_table(
            rejected_records(upload_records), join_path(output_dir, "rejected_uploads")
        ),
    }
    quarantined_df = run_concurrently(spark, quarantine_writes)["untimed"]
    table.replace(valid_draft)
    release_materialized(upload_records)

    all_lines = table.read().unionByName(quarantined_df, allowMissingColumns=True)
    group_cols = [STORE, "channel", sale_date.alias(SALE_DATE)]
    return sum_by(
        all_lines,
        group_cols,
        line_count=F.lit(1),
        **{TARGET: "quantity", SALES: "total_price"}
    )

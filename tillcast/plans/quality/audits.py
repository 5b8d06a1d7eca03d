"""Audits of order lines that are dropped or misparsed when building the hourly table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.amounts import cents_to_money
from tillcast.functions.dates import parse_date
from tillcast.operators.lines import (
    CENTS,
    UNITS,
    has_valid_time,
    sale_time_error_reason,
)
from tillcast.operators.mix import sum_by
from tillcast.plans.inputs import read_priced_lines
from tillcast.schema import ORDER_LINES, STORE
from tillcast.sources.tables import read_table


def date_dialect_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count, per store, the dates each dialect parses and those where day-first and month-first parsing disagree."""
    dialects = ("day_first", "month_first", "mixed")
    date_counts = (
        read_table(spark, source, ORDER_LINES).groupBy(STORE, "order_date").count()
    )
    parsed_df = date_counts.withColumns(
        {dialect: parse_date("order_date", dialect) for dialect in dialects}
    )
    return sum_by(
        parsed_df,
        [STORE],
        line_count="count",
        **{dialect: _line_count_if(F.isnotnull(dialect)) for dialect in dialects},
        conflicting=_line_count_if(F.col("day_first") != F.col("month_first")),
        unreadable=_line_count_if(F.isnull("mixed")),
    )


def store_date_order(spark: SparkSession, source: str) -> DataFrame:
    """Infer whether each store's dates are day-first or month-first, and count errors from day-first parsing.

    Ambiguous dates like 1/2/2024 are resolved by arrival date, since nearly all lines are received on the day
    of sale. The format that matches the arrival date more often is chosen; a tie is `unknown`. For month-first
    stores, `misdated_lines` counts lines parsed to the wrong date and `lost_lines` counts parse failures.
    """
    lines = read_table(spark, source, ORDER_LINES.needing("received_at"))
    date_counts = lines.groupBy(
        STORE, "order_date", F.col("received_at").cast("date").alias("arrival")
    ).count()
    parsed_df = date_counts.withColumns(
        {
            "usual": parse_date("order_date"),
            "swapped": parse_date("order_date", "month_first_dashed"),
        }
    )
    day_first_date, month_first_date, arrival_date = map(
        F.col, ("usual", "swapped", "arrival")
    )
    store_counts = sum_by(
        parsed_df,
        [STORE],
        day_first_matches=_line_count_if(day_first_date == arrival_date),
        month_first_matches=_line_count_if(month_first_date == arrival_date),
        misdated_lines=_line_count_if(day_first_date != month_first_date),
        lost_lines=_line_count_if(
            day_first_date.isNull() & month_first_date.isNotNull()
        ),
    )
    is_month_first = F.col("month_first_matches") > F.col("day_first_matches")
    error_counts = {
        name: F.when(is_month_first, F.col(name)).otherwise(0)
        for name in ("misdated_lines", "lost_lines")
    }
    is_day_first = F.col("day_first_matches") > F.col("month_first_matches")
    date_order = (
        F.when(is_month_first, "month_first")
        .when(is_day_first, "day_first")
        .otherwise("unknown")
    )
    return store_counts.withColumns({**error_counts, "date_order": date_order})


def dropped_line_reconciliation(
    spark: SparkSession, source: str, dialect: str = "day_first"
) -> DataFrame:
    """Reconcile line counts, units and revenue for kept lines and each drop reason, with a grand total row."""
    group_cols = ["order_date", has_valid_time().alias("timed")]
    date_totals = sum_by(
        read_priced_lines(spark, source),
        group_cols,
        lines=F.lit(1),
        units=UNITS,
        cents=CENTS,
    )
    outcome = F.coalesce(
        sale_time_error_reason(F.col("timed"), dialect), F.lit("kept")
    ).alias("outcome")
    measures = {name: name for name in ("lines", UNITS, CENTS)}
    outcome_totals = sum_by(date_totals, [outcome], **measures)
    grand_total = sum_by(outcome_totals, [], **measures).withColumn(
        "outcome", F.lit("all")
    )
    return outcome_totals.unionByName(grand_total).select(
        "outcome",
        F.zeroifnull("lines").alias("line_count"),
        F.col(UNITS).alias("quantity"),
        cents_to_money(CENTS).alias("revenue"),
    )


def _line_count_if(condition: Column) -> Column:
    return F.when(condition, F.col("count")).otherwise(0)

"""Sales reports by hour, day and month."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.functions.amounts import truncated_units
from tillcast.operators import over_time
from tillcast.operators.features import daily_rollup, hourly_rollup
from tillcast.operators.lines import (
    SALE_DATE,
    UNITS,
    sum_by_sale_date,
    has_valid_time,
    sum_by_sale_hour,
    with_sale_date,
)
from tillcast.operators.mix import sum_by
from tillcast.operators.ordering import preview, top_per_group
from tillcast.plans.inputs import read_labelled_history, read_priced_lines
from tillcast.schema import CATEGORY, HOUR, ORDER_LINES, SIZE, STORE, TARGET, TOTALS
from tillcast.sources.sinks import publish_report
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import materialize


def size_and_category_by_hour_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report units per hour of day, separately by size and by category, including lines with invalid dates."""
    report = over_time.hourly_totals_per_dimension(
        read_priced_lines(spark, source), [SIZE, CATEGORY]
    )
    return publish_report(report, output, "units_by_hour", order=report.columns)


def sales_over_time_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    weekday_dialect: str = "month_first",
    day_dialect: str = "mixed",
) -> DataFrame:
    """Report units by weekday and hour, by day and by month of year, from a single scan.

    Each report is written to its own folder. Returns the union of the three, labelled by the `report` column.
    """
    # Pre-aggregate by the raw date string so each distinct value is parsed once per hour, not once per line.
    hour = dates.parse_hour("order_time").alias("hour")
    hourly = sum_by(read_priced_lines(spark, source), ["order_date", hour], units=UNITS)
    if output:
        hourly = materialize(hourly)

    masked = hourly.withColumn(
        "order_date", F.when(F.isnotnull("hour"), F.col("order_date"))
    )
    parsed = with_sale_date(hourly, day_dialect)
    reports = {
        "weekday_hour": over_time.weekday_hour_totals(
            with_sale_date(masked, weekday_dialect), SALE_DATE, F.col("hour")
        ),
        "day": over_time.daily_totals(parsed),
        "month": over_time.monthly_totals(parsed),
    }
    labelled_reports = [
        publish_report(
            report, output, f"units_by_{name}", order=report.columns
        ).withColumn("report", F.lit(name))
        for name, report in reports.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_reports
    )
    return combined.select("report", "weekday", "hour", SALE_DATE, "month", "quantity")


def monthly_size_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dialect: str = "month_first",
) -> DataFrame:
    """Report units per month of year and size, sorted by month and size. Fractional quantities are truncated."""
    lines = read_table(spark, source, ORDER_LINES).filter(has_valid_time())
    daily = sum_by_sale_date(lines, [SIZE], dialect, units=truncated_units("quantity"))
    totals = over_time.monthly_totals(daily, by=[SIZE])
    report = totals.select(
        "month", dates.month_name("month").alias("month_name"), SIZE, "quantity"
    )
    return publish_report(
        report.orderBy("month", SIZE), output, "units_by_month_and_size"
    )


def top_size_per_month(
    spark: SparkSession, source: str, dialect: str = "day_first"
) -> DataFrame:
    """Return the best-selling size for each month of year, breaking ties alphabetically by size."""
    daily = sum_by_sale_date(
        read_priced_lines(spark, source).filter(has_valid_time()),
        [SIZE],
        dialect,
        units=UNITS,
    )
    totals = over_time.monthly_totals(daily, by=[SIZE])
    return top_per_group(
        totals, ["month"], [F.desc("quantity"), F.asc_nulls_last(SIZE)]
    ).drop("position")


def store_daily_rollup(
    spark: SparkSession, source: str, dialect: str = "day_first"
) -> DataFrame:
    """Return totals and units by size and by category, with one row per store and day that had a sale."""
    return daily_rollup(read_table(spark, source, ORDER_LINES), [STORE], dialect)


def store_weekday_hour_profile(
    spark: SparkSession, source: str, dialect: str = "day_first"
) -> DataFrame:
    """Sum units by store, weekday and hour, flagging each weekday's peak hour for shift planning."""
    hourly = sum_by_sale_hour(
        read_priced_lines(spark, source), [STORE], dialect, units=UNITS
    )
    totals = over_time.weekday_hour_totals(hourly, SALE_DATE, F.hour(HOUR), by=[STORE])
    rank_window = Window.partitionBy(STORE, "weekday").orderBy(
        F.desc("quantity"), "hour"
    )
    return totals.withColumn("is_peak", F.row_number().over(rank_window) == 1)


def earliest_hours_preview(
    spark: SparkSession, source: str, count: int = 20, dialect: str = "day_first"
) -> DataFrame:
    """Return the first rows of the chain-wide hourly series as a sanity check on date parsing."""
    hourly = hourly_rollup(
        read_table(spark, source, ORDER_LINES), dialect=dialect, breakdowns={}
    )
    return preview(hourly, HOUR, count).select(HOUR, "position", *TOTALS)


def daily_demand_decomposition(spark: SparkSession, source: str) -> DataFrame:
    """Decompose daily demand per store into trend, weekday effect and residual. Days without sales count as zero."""
    day = F.col(HOUR).cast("date").alias(SALE_DATE)
    daily = sum_by(read_labelled_history(spark, source), [STORE, day], quantity=TARGET)
    return over_time.weekly_decomposition(daily, [STORE])

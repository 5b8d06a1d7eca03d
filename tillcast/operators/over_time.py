"""Unit sales aggregated by hour of day, weekday, date and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.operators.lines import SALE_DATE, UNITS
from tillcast.operators.mix import sum_by


def weekday_hour_totals(
    df: DataFrame, date_col: str, hour: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Sum units by weekday name and hour across all weeks."""
    totals = df.groupBy(*by, F.dayofweek(date_col), hour.alias("hour")).agg(
        F.min(date_col).alias("_example"), F.sum(UNITS).alias("quantity")
    )
    return totals.select(
        *by, dates.weekday_name("_example").alias("weekday"), "hour", "quantity"
    )


def daily_totals(df: DataFrame, date_col: str = SALE_DATE) -> DataFrame:
    return sum_by(df, [F.col(date_col).cast("date").alias(SALE_DATE)], quantity=UNITS)


def monthly_totals(
    df: DataFrame, date_col: str = SALE_DATE, by: Sequence[str] = ()
) -> DataFrame:
    """Sum units by month of year across all years."""
    return sum_by(df, [F.month(date_col).alias("month"), *by], quantity=UNITS)


def hourly_totals_per_dimension(
    lines: DataFrame, dims: Sequence[str], time_col: str = "order_time"
) -> DataFrame:
    """Sum units by hour of day for each dimension in `dims` separately, ignoring the date."""
    totals = sum_by(
        lines, [*dims, dates.parse_hour(time_col).alias("hour")], units=UNITS
    )
    unpivoted = totals.unpivot(
        ["hour", UNITS], list(dims), "dimension", "dimension_value"
    )
    non_null = unpivoted.dropna(subset=["hour", "dimension_value"])
    return sum_by(non_null, ["dimension", "dimension_value", "hour"], quantity=UNITS)


def weekly_decomposition(
    daily_df: DataFrame, by: Sequence[str], date_col: str = SALE_DATE
) -> DataFrame:
    """Decompose each series' daily `quantity` into a centred seven-day `trend`, `weekday_effect` and `remainder`.

    Missing dates within a series are filled with 0. The weekday effects sum to 0, and are null unless every
    weekday has a trend value. All windows share one shuffle, and their size is bounded by the date range.
    """
    series_window = Window.partitionBy(*by)
    ordered_window = series_window.orderBy(date_col)
    span_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(ordered_window), 1), F.col(date_col)
    )
    spans = daily_df.withColumn("_days", F.sequence(date_col, span_end))
    filled = spans.select(
        *by, "quantity", F.posexplode("_days").alias("_gap", date_col)
    )
    filled = filled.select(
        *by,
        date_col,
        F.when(F.col("_gap") == 0, F.col("quantity")).otherwise(0).alias("quantity")
    )

    week_window = ordered_window.rowsBetween(-3, 3)
    with_trend = filled.withColumn(
        "trend",
        F.when(
            F.count("*").over(week_window) == 7, F.sum("quantity").over(week_window) / 7
        ),
    )
    detrended = F.col("quantity") - F.col("trend")
    raw_effects = F.array(
        *(
            F.avg(F.when(F.weekday(date_col) == weekday, detrended)).over(series_window)
            for weekday in range(7)
        )
    )
    effect = (
        F.col("_raw")[F.weekday(date_col)]
        - sum(F.col("_raw")[weekday] for weekday in range(7)) / 7
    )
    components = {"weekday_effect": effect, "remainder": detrended - effect}
    return (
        with_trend.withColumn("_raw", raw_effects).withColumns(components).drop("_raw")
    )

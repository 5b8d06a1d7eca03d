"""Parse raw order lines into typed sale time, quantity and revenue columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import amounts, dates, evaluate_once
from tillcast.schema import HOUR

UNITS = "units"
CENTS = "cents"
SALE_DATE = "sale_date"
SALE_TIME = "order_timestamp"


def with_amounts(
    lines: DataFrame, quantity_col: str = "quantity", price_col: str = "total_price"
) -> DataFrame:
    """Add `units` and `cents`, the line's quantity and revenue as exact integers."""
    return lines.withColumns(
        {UNITS: amounts.units(quantity_col), CENTS: amounts.cents(price_col)}
    )


def with_sale_date(
    lines: DataFrame, dialect: str = "day_first", date_col: str = "order_date"
) -> DataFrame:
    """Add `sale_date`, dropping lines whose date cannot be parsed."""
    return _with_parsed_column(lines, SALE_DATE, dates.parse_date(date_col, dialect))


def with_sale_hour(
    lines: DataFrame,
    dialect: str = "day_first",
    date_col: str = "order_date",
    time_col: str = "order_time",
) -> DataFrame:
    """Add the sale time truncated to the hour, dropping lines whose date or time cannot be parsed."""
    return _with_parsed_column(
        lines, HOUR, dates.parse_hour_start(date_col, time_col, dialect)
    )


def with_sale_time(
    lines: DataFrame,
    dialect: str = "day_first",
    date_col: str = "order_date",
    time_col: str = "order_time",
    keep_untimed: bool = False,
) -> DataFrame:
    """Add `order_timestamp`. Lines with an unparseable date or time are dropped, or get null if `keep_untimed`."""
    parsed = dates.parse_timestamp(date_col, time_col, dialect)
    if keep_untimed:
        return lines.withColumn(SALE_TIME, evaluate_once(parsed))
    return _with_parsed_column(lines, SALE_TIME, parsed)


def sum_by_sale_date(
    lines: DataFrame,
    by: Sequence[str],
    dialect: str = "day_first",
    /,
    **measures: Column | str,
) -> DataFrame:
    """Pre-aggregate by key and raw date string, then apply `with_sale_date`. Callers do the final aggregation.

    Parsing a date costs several times as much as grouping by its string, so the lines are summed first.
    """
    sum_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return with_sale_date(
        lines.groupBy(*by, "order_date").agg(*sum_exprs), dialect
    ).drop("order_date")


def sum_by_sale_hour(
    lines: DataFrame,
    by: Sequence[str],
    dialect: str = "day_first",
    /,
    **measures: Column | str,
) -> DataFrame:
    """Pre-aggregate the lines and add the sale hour as in `with_sale_hour`. See `sum_by_sale_date`."""
    parsed_lines = _with_parsed_column(lines, "_hour", dates.parse_hour("order_time"))
    hourly_sums = sum_by_sale_date(parsed_lines, [*by, "_hour"], dialect, **measures)
    hour_start = dates.add_hours(F.col(SALE_DATE).cast("timestamp_ntz"), F.col("_hour"))
    return hourly_sums.withColumn(HOUR, hour_start).drop("_hour")


def has_valid_time(time_col: str = "order_time") -> Column:
    """Return whether the time of day can be parsed, or null if it is missing."""
    return F.col(time_col).rlike(dates.TIME_PATTERN)


def sale_time_error_reason(
    time_is_valid: Column, dialect: str = "day_first", date_col: str = "order_date"
) -> Column:
    """Return a line's first date or time validation error, given its `has_valid_time` result; null if valid."""
    return (
        F.when(F.isnull(date_col), "missing_date")
        .when(dates.parse_date(date_col, dialect).isNull(), "bad_date")
        .when(time_is_valid.isNull(), "missing_time")
        .when(~time_is_valid, "bad_time")
    )


def _with_parsed_column(lines: DataFrame, name: str, parsed: Column) -> DataFrame:
    return lines.withColumn(name, evaluate_once(parsed)).filter(F.isnotnull(name))

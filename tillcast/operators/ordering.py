"""Row indexing, leading fractions and top-N selection, without sending a whole series to one task."""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start, timestamp_ntz_literal
from tillcast.schema import HOUR

INDEX = "series_index"
LENGTH = "series_length"


def with_series_index(
    series: DataFrame, by: Sequence[str], order: str = HOUR
) -> DataFrame:
    """Add each row's zero-based `series_index` in time order, and its `series_length`.

    Rows are ranked within their month and offset by the row count of all earlier months. The series-wide
    window holds only one count per month, so long series do not cause skew. The keys must
    not be null, and `order` must be unique within a series.
    """
    df = series.withColumn("_month", month_start(order))
    month_keys = [*by, "_month"]
    series_window = Window.partitionBy(*by)
    monthly_counts = df.groupBy(*month_keys).agg(F.count("*").alias("_rows"))
    offsets = monthly_counts.select(
        *month_keys,
        (F.sum("_rows").over(series_window.orderBy("_month")) - F.col("_rows")).alias(
            "_before"
        ),
        F.sum("_rows").over(series_window).alias(LENGTH),
    )
    ranked = df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*month_keys).orderBy(order))
    )
    index = F.col("_before") + F.col("_rank") - 1
    return ranked.join(offsets, month_keys).select(
        *series.columns, index.alias(INDEX), LENGTH
    )


def take_leading_fraction(
    series: DataFrame, fraction: float, by: Sequence[str], order: str = HOUR
) -> DataFrame:
    """Return the first `floor(fraction * n)` rows of each series, where `n` is its length."""
    ratio = Fraction(fraction).limit_denominator()
    if not 0 <= ratio <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    within_fraction = (F.col(INDEX) + 1) * ratio.denominator <= F.col(
        LENGTH
    ) * ratio.numerator
    return (
        with_series_index(series, by, order).filter(within_fraction).drop(INDEX, LENGTH)
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], count: int = 1
) -> DataFrame:
    """Return each group's top `count` rows with their `position`. Each task applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def preview(df: DataFrame, order: str, count: int = 20) -> DataFrame:
    """Return the first `count` rows overall, with their `position`."""
    return (
        df.orderBy(order)
        .limit(count)
        .withColumn("position", F.row_number().over(Window.orderBy(order)))
    )


def build_time_range_filters(
    df: DataFrame, order: str, count: int
) -> dict[datetime, Column]:
    """Return filters that split `df` into equal time ranges, earliest first, keyed by inclusive end timestamp."""
    min_ts, max_ts = df.agg(
        *(agg_fn(order).cast("timestamp_ntz") for agg_fn in (F.min, F.max))
    ).first()
    if min_ts is None:
        return {}
    filters, after_previous_end = {}, F.lit(True)
    for end in sorted(
        {min_ts + (max_ts - min_ts) * step // count for step in range(1, count + 1)}
    ):
        filters[end] = after_previous_end & (F.col(order) <= timestamp_ntz_literal(end))
        after_previous_end = F.col(order) > timestamp_ntz_literal(end)
    return filters

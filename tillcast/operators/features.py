"""Aggregate order lines into an hourly series and derive calendar and lag features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.functions.amounts import cents_to_money
from tillcast.operators.lines import (
    CENTS,
    SALE_DATE,
    UNITS,
    sum_by_sale_date,
    has_valid_time,
    sum_by_sale_hour,
    with_amounts,
)
from tillcast.operators.mix import sum_by
from tillcast.operators.ordering import INDEX, with_series_index
from tillcast.schema import (
    BREAKDOWNS,
    HOUR,
    LAG_OFFSETS,
    LAGGED_MEASURES,
    SALES,
    STORE,
    TARGET,
    feature_columns,
    lag_name,
)

SALE_MONTH = "sale_month"

# Measure name -> the (column, value) filter for the units it sums. Non-matching lines contribute 0.
Breakdowns = Mapping[str, tuple[str, str]]

# Periods at which lags reset to 0. With `month_of_year`, each January continues from the previous January.
LAG_RESET_PERIODS = {"month": dates.month_start, "month_of_year": F.month}


def hourly_rollup(
    lines: DataFrame,
    by: Sequence[str] = (),
    dialect: str = "day_first",
    breakdowns: Breakdowns = BREAKDOWNS,
) -> DataFrame:
    """Aggregate the measures by clock hour. Hours without sales are not filled in."""
    hourly_sums = sum_by_sale_hour(
        with_amounts(lines), by, dialect, **_line_measures(breakdowns)
    )
    return _rollup(hourly_sums, [*by, HOUR], breakdowns)


def daily_rollup(
    lines: DataFrame,
    by: Sequence[str] = (),
    dialect: str = "day_first",
    breakdowns: Breakdowns = BREAKDOWNS,
) -> DataFrame:
    """Aggregate the same lines and measures as `hourly_rollup`, by day."""
    daily_sums = sum_by_sale_date(
        with_amounts(lines.filter(has_valid_time())),
        by,
        dialect,
        **_line_measures(breakdowns),
    )
    return _rollup(daily_sums, [*by, SALE_DATE], breakdowns)


def with_calendar(rows: DataFrame, timestamp: str = HOUR) -> DataFrame:
    return rows.withColumns(dates.calendar_parts(timestamp))


def with_lags(
    series: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (STORE,),
    offsets: Sequence[int] = LAG_OFFSETS,
    restart: str = "month",
    order: str = HOUR,
    fill: int | None = 0,
) -> DataFrame:
    """Add `lag_<measure>_<k>`, the value `k` rows (not hours) earlier; `fill` if that is missing or null.

    All lags share one window. Because they reset, each partition holds at most 744 rows per year.
    """
    period_df = series.withColumn("_period", LAG_RESET_PERIODS[restart](order))
    return _add_lag_columns(
        period_df, measures, offsets, [*by, "_period"], order, fill
    ).drop("_period")


def with_continuous_lags(
    series: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (STORE,),
    offsets: Sequence[int] = LAG_OFFSETS,
    order: str = HOUR,
    stretch_rows: int = 4096,
) -> DataFrame:
    """Add lags as in `with_lags` but without resets, along with the `with_series_index` columns.

    Each series is split into equal-sized chunks, each prefixed with copies of the preceding rows its lags need.
    """
    max_lag = max(offsets)
    chunk_size = max(stretch_rows, max_lag)
    chunk_id, overlap_chunk_id = (
        F.expr(f"({INDEX} + {offset}) div {chunk_size}") for offset in (0, max_lag)
    )
    chunks = with_series_index(series, by, order).withColumn(
        "_stretch", F.explode(F.sequence(chunk_id, overlap_chunk_id))
    )
    lagged = _add_lag_columns(chunks, measures, offsets, [*by, "_stretch"], INDEX)
    return lagged.filter(F.col("_stretch") == chunk_id).drop("_stretch")


def feature_table(
    hourly_df: DataFrame, by: Sequence[str] = (), restart: str = "month"
) -> DataFrame:
    """Return the hourly measures with their calendar columns and all 33 lags."""
    features = with_lags(with_calendar(hourly_df), LAGGED_MEASURES, by, restart=restart)
    return features.selectExpr(*feature_columns(*by))


def store_hour_sums(lines: DataFrame, dialect: str = "day_first") -> DataFrame:
    """Partially aggregate the measures by store and hour, and add `sale_month` (e.g. `2024-03`)."""
    sums = sum_by_sale_hour(
        with_amounts(lines), [STORE], dialect, **_line_measures(BREAKDOWNS)
    )
    return sums.withColumn(
        SALE_MONTH, F.substring(F.col(SALE_DATE).cast("string"), 1, 7)
    ).drop(SALE_DATE)


def store_features_by_month(sums: DataFrame) -> DataFrame:
    """Build every store's `feature_table` from complete months of `store_hour_sums`.

    The rollup and the lags share one range shuffle by month and store. It also leaves each task with
    few months, so the wide result can be written partitioned by month without another shuffle.
    """
    keys = [STORE, SALE_MONTH]
    hourly_df = _rollup(
        sums.repartitionByRange(SALE_MONTH, STORE), [*keys, HOUR], BREAKDOWNS
    )
    return feature_table(hourly_df, keys).drop(SALE_MONTH)


def filter_labelled(history: DataFrame) -> DataFrame:
    """Keep the hours with a non-null target, which are usable for training and testing."""
    return history.filter(F.isnotnull(TARGET))


def select_model_inputs(history: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select store, hour, target and the given features. Unlabelled hours are dropped before computing lags."""
    rows = with_calendar(filter_labelled(history))
    measures_to_lag = [
        name
        for name in LAGGED_MEASURES
        if any(lag_name(name, k) in features for k in LAG_OFFSETS)
    ]
    if measures_to_lag:
        rows = with_lags(rows, measures_to_lag)
    return rows.selectExpr(STORE, HOUR, TARGET, *features)


def _line_measures(breakdowns: Breakdowns) -> dict[str, Column | str]:
    breakdown_exprs = {
        name: F.when(F.col(column) == value, F.col(UNITS)).otherwise(0)
        for name, (column, value) in breakdowns.items()
    }
    return {**breakdown_exprs, TARGET: UNITS, SALES: CENTS}


def _rollup(sums: DataFrame, keys: Sequence[str], breakdowns: Breakdowns) -> DataFrame:
    totals = sum_by(sums, keys, **{name: name for name in (*breakdowns, TARGET, SALES)})
    return totals.withColumn(SALES, cents_to_money(SALES))


def _add_lag_columns(
    rows: DataFrame,
    measures: Sequence[str],
    offsets: Sequence[int],
    partition_cols: Sequence[str],
    order: str,
    fill: int | None = 0,
) -> DataFrame:
    fallback = "NULL" if fill is None else fill
    window = f"PARTITION BY {', '.join(f'`{key}`' for key in partition_cols)} ORDER BY `{order}`"
    lag_exprs = [
        f"coalesce(lag(`{measure}`, {offset}) OVER ({window}), {fallback}) AS `{lag_name(measure, offset)}`"
        for measure in measures
        for offset in offsets
    ]
    return rows.selectExpr("*", *lag_exprs)

"""Outlier detection using interquartile range (IQR) fences."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.folds import FOLD, TimeFolds
from tillcast.operators.joins import join_with_salting
from tillcast.operators.quantiles import (
    FREQUENCY,
    discrete_quantiles,
    histogram,
    interpolated_quantiles,
)
from tillcast.schema import HOUR

FENCE_FACTOR = 1.5
FENCES = ("q1", "q3", "lower_fence", "upper_fence")
_QUARTILES = {"q1": 0.25, "q3": 0.75}


def iqr_fences(
    df: DataFrame, value: str, by: Sequence[str] = (), factor: float = FENCE_FACTOR
) -> DataFrame:
    """Compute exact, linearly interpolated quartiles and IQR fences for each group."""
    return _with_fence_bounds(
        interpolated_quantiles(df, value, by, **_QUARTILES), F.lit(float(factor))
    )


def discrete_fences(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    band: float,
    factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Compute IQR fences using `discrete_quantiles`. Integer inputs produce exact decimal fences."""
    return _with_fence_bounds(
        discrete_quantiles(df, value, by, band, **_QUARTILES),
        F.lit(Decimal(str(factor))),
    )


def is_outside(value: str) -> Column:
    """Return whether the `value` column is strictly outside the row's fences."""
    return ~F.col(value).between(F.col("lower_fence"), F.col("upper_fence"))


def flag_outliers(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    factor: float = FENCE_FACTOR,
    salt_col: str = HOUR,
) -> DataFrame:
    """Add the group's fences and an `is_outlier` flag. `salt_col` can be any column that varies within a group."""
    with_fences = join_with_salting(df, iqr_fences(df, value, by, factor), by, salt_col)
    return with_fences.withColumn("is_outlier", is_outside(value))


def drop_outliers(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    factor: float = FENCE_FACTOR,
    salt_col: str = HOUR,
) -> DataFrame:
    """Return the rows whose value is within their group's fences (inclusive)."""
    return (
        flag_outliers(df, value, by, factor, salt_col)
        .filter(~F.col("is_outlier"))
        .select(*df.columns)
    )


def fence_report(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    factor: float = FENCE_FACTOR,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Count the rows below, within and above each group's fences. `fences` defaults to `iqr_fences`."""
    if fences is None:
        fences = iqr_fences(df, value, by, factor)

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(FREQUENCY)).otherwise(0))

    is_inlier = ~is_outside(value)
    inlier_sum = F.sum(
        F.when(is_inlier, F.col(value).cast("double") * F.col(FREQUENCY))
    )
    return (
        join_with_salting(histogram(df, value, by), fences, by, spread_by=value)
        .groupBy(*by, *FENCES)
        .agg(
            F.sum(FREQUENCY).alias("row_count"),
            count_where(F.col(value) < F.col("lower_fence")).alias("below_count"),
            count_where(F.col(value) > F.col("upper_fence")).alias("above_count"),
            count_where(is_inlier).alias("kept_rows"),
            count_where(~is_inlier).alias("removed_rows"),
            F.try_divide(inlier_sum, count_where(is_inlier)).alias("kept_mean"),
        )
    )


def training_fence_report(
    df: DataFrame, folds: TimeFolds, value: str, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Compute `fence_report` on each fold's training rows, excluding test rows."""
    return fence_report(
        folds.assign(df).filter(F.col("role") == "train"), value, [FOLD], factor
    )


def _with_fence_bounds(quartiles: DataFrame, factor: Column) -> DataFrame:
    margin = (F.col("q3") - F.col("q1")) * factor
    return quartiles.withColumns(
        {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}
    )

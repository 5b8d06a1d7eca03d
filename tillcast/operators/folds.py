"""Expanding-window folds for time series cross-validation, which never train on future data.

With `n` timestamps and `k` folds, the last `k` blocks of `n // (k + 1)` timestamps are the test sets,
and each fold trains on everything before its block.
"""

from bisect import bisect_right
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start, timestamp_ntz_literal
from tillcast.operators.ordering import INDEX, LENGTH, with_series_index
from tillcast.schema import HOUR

FOLD = "fold"
FOLD_COUNT = 5
SET_INDEX = "set_number"
SET_MASK = "_sets"

# Named, possibly overlapping subsets of a table, each defined by a filter condition.
RowSets = Mapping[Hashable, Column]


class SeriesTooShort(ValueError):
    """Raised when there are too few hours for every fold to have non-empty training and test sets."""


@dataclass(frozen=True)
class Fold:
    number: int
    test_start: datetime
    train_rows: int
    test_rows: int


@dataclass(frozen=True)
class TimeFolds:
    """Folds shared by all stores. Boundaries are timestamps, so rows are selected with filters, not joins."""

    folds: tuple[Fold, ...]
    order: str = HOUR

    def __iter__(self):
        return iter(self.folds)

    @property
    def last(self) -> Fold:
        return self.folds[-1]

    @property
    def row_count(self) -> int:
        return self.last.train_rows + self.last.test_rows

    def trains(self, fold: Fold) -> Column:
        return F.col(self.order) < timestamp_ntz_literal(fold.test_start)

    def tests(self, fold: Fold) -> Column:
        after_train = ~self.trains(fold)
        return (
            after_train
            if fold == self.last
            else after_train & self.trains(self.folds[fold.number])
        )

    def training_sets(self) -> dict[int, Column]:
        return {fold.number: self.trains(fold) for fold in self}

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add `fold`, the fold whose test set contains the row; 0 for the earliest, training-only rows."""
        start_flags = [
            f"int(`{self.order}` >= TIMESTAMP_NTZ '{fold.test_start}')" for fold in self
        ]
        return df.withColumn(FOLD, F.expr(" + ".join(start_flags)))

    def tested(self, df: DataFrame) -> DataFrame:
        """Return the rows of all test sets, each with its `fold`."""
        return self.with_block(df.filter(~self.trains(self.folds[0])))

    def assign(self, df: DataFrame) -> DataFrame:
        """Repeat each row for every `fold` that uses it, with its `role` in that fold: `train` or `test`."""
        blocks = self.with_block(df).withColumnRenamed(FOLD, "_block")
        fold_numbers = F.sequence(
            F.greatest("_block", F.lit(1)), F.lit(self.last.number)
        )
        role = F.when(F.col(FOLD) == F.col("_block"), "test").otherwise("train")
        return (
            blocks.withColumn(FOLD, F.explode(fold_numbers))
            .withColumn("role", role)
            .drop("_block")
        )


def build_time_folds(
    df: DataFrame, count: int = FOLD_COUNT, order: str = HOUR
) -> TimeFolds:
    """Split the distinct hours in `df` into folds.

    Monthly counts locate the month of each fold boundary, and a second pass over only those months
    finds the exact hours. This avoids a global sort and collects only one row per month.
    """
    hours = (
        df.groupBy(order)
        .agg(F.count("*").alias("rows"))
        .withColumn("month", month_start(order))
    )
    months = sorted(
        hours.groupBy("month")
        .agg(F.count("*").alias("hours"), F.sum("rows").alias("rows"))
        .collect()
    )
    hour_offsets = [0, *accumulate(month.hours for month in months)]
    row_offsets = [0, *accumulate(month.rows for month in months)]
    block_size = hour_offsets[-1] // (count + 1)
    if block_size == 0:
        raise SeriesTooShort(
            f"{count} folds need at least {count + 1} distinct hours, found {hour_offsets[-1]}"
        )

    boundaries = []
    for position in range(
        hour_offsets[-1] - count * block_size, hour_offsets[-1], block_size
    ):
        index = bisect_right(hour_offsets, position) - 1
        boundaries.append(
            (
                months[index].month,
                position - hour_offsets[index] + 1,
                row_offsets[index],
            )
        )

    month_window = Window.partitionBy("month").orderBy(order)
    ranked = hours.filter(
        F.col("month").isin([month for month, _, _ in boundaries])
    ).select(
        "month",
        F.row_number().over(month_window).alias("rank"),
        F.col(order).cast("timestamp_ntz").alias("start"),
        (F.sum("rows").over(month_window) - F.col("rows")).alias("earlier"),
    )
    candidates = ranked.filter(
        F.col("rank").isin([rank for _, rank, _ in boundaries])
    ).collect()
    lookup = {(row.month, row.rank): row for row in candidates}

    test_starts = [lookup[month, rank].start for month, rank, _ in boundaries]
    train_sizes = [
        *(offset + lookup[month, rank].earlier for month, rank, offset in boundaries),
        row_offsets[-1],
    ]
    folds = (
        Fold(i + 1, test_starts[i], train_sizes[i], train_sizes[i + 1] - train_sizes[i])
        for i in range(count)
    )
    return TimeFolds(tuple(folds), order)


def lookup_by_fold(values: Mapping[int, float]) -> Column:
    """Return an expression that looks up each row's `fold` in a small map of numeric values."""
    entries = ", ".join(
        f"{fold}, {to_sql_literal(value)}" for fold, value in values.items()
    )
    return F.expr(f"map({entries})[{FOLD}]")


def to_sql_literal(value: float) -> str:
    """Format a number as an exact `bigint` or `double` literal."""
    return f"{value}L" if isinstance(value, int) else f"{float(value)!r}D"


def explode_row_sets(df: DataFrame, sets: RowSets) -> DataFrame:
    """Repeat each row for every set it belongs to, adding that set's zero-based index in `sets`."""
    set_indices = F.array(
        *(F.when(condition, i) for i, condition in enumerate(sets.values()))
    )
    return df.withColumn(SET_INDEX, F.explode(set_indices)).filter(
        F.isnotnull(SET_INDEX)
    )


def with_set_mask(df: DataFrame, sets: RowSets) -> DataFrame:
    """Add the `_sets` bitmask, where bit n marks membership of set n, and drop rows that are in no set."""
    if len(sets) > 63:
        raise ValueError(f"at most 63 sets can share a pass, not {len(sets)}")
    bits = (
        F.when(condition, 1 << i).otherwise(0).cast("bigint")
        for i, condition in enumerate(sets.values())
    )
    return df.withColumn(SET_MASK, sum(bits)).filter(F.col(SET_MASK) != 0)


def explode_set_mask(df: DataFrame, count: int) -> DataFrame:
    """Apply `explode_row_sets` using the `_sets` bitmask. Aggregating by `_sets` first leaves few rows to explode."""
    return explode_row_sets(
        df, {i: F.getbit(SET_MASK, F.lit(i)) == 1 for i in range(count)}
    ).drop(SET_MASK)


def with_series_fold(
    series: DataFrame, by: Sequence[str], count: int = FOLD_COUNT, order: str = HOUR
) -> DataFrame:
    """Add `fold` as in `TimeFolds.with_block`, but per series. Series that are too short are dropped."""
    blocks_from_end = (
        f"({LENGTH} - 1 - {INDEX}) div greatest({LENGTH} div {count + 1}, 1)"
    )
    eligible = with_series_index(series, by, order).filter(F.col(LENGTH) > count)
    return eligible.withColumn(
        FOLD, F.expr(f"int(greatest({count} - {blocks_from_end}, 0))")
    ).drop(INDEX, LENGTH)


def find_short_series(
    series: DataFrame, by: Sequence[str], count: int = FOLD_COUNT
) -> DataFrame:
    """Return the series that `with_series_fold` drops, with their `hour_count`."""
    return (
        series.groupBy(*by)
        .agg(F.count("*").alias("hour_count"))
        .filter(F.col("hour_count") <= count)
    )


def series_fold_bounds(
    series: DataFrame, by: Sequence[str], count: int = FOLD_COUNT, order: str = HOUR
) -> DataFrame:
    """Return the row count and the first and last hour of each series' training and test sets."""
    blocks = (
        with_series_fold(series, by, count, order)
        .groupBy(*by, FOLD)
        .agg(
            F.count("*").alias("test_rows"),
            F.min(order).alias("test_start"),
            F.max(order).alias("test_end"),
        )
    )
    training_window = (
        Window.partitionBy(*by).orderBy(FOLD).rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks.select(
        *by,
        FOLD,
        F.sum("test_rows").over(training_window).alias("train_rows"),
        "test_rows",
        F.min("test_start").over(training_window).alias("train_start"),
        F.max("test_end").over(training_window).alias("train_end"),
        "test_start",
        "test_end",
    ).filter(F.col(FOLD) > 0)

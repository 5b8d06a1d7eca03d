"""Gradient-boosted trees on hour, month and weekday, fitted in a single pass.

These features have only 24 * 12 * 7 = 2,016 combinations, called cells. Under squared error, a cell's
row count and target sum are sufficient statistics. Spark therefore aggregates the input by cell, and
the trees are trained on that fixed-size table. The fitted model is one forecast per cell.
"""

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.base import (
    FormulaModel,
    SharedPassEstimator,
    require_rows,
    row_hash,
)
from tillcast.models.boosting import BoostingParams, init_root_nodes, route_to_children
from tillcast.operators.folds import SET_INDEX, RowSets, explode_row_sets
from tillcast.schema import CALENDAR, CALENDAR_RANGES, TARGET, to_ddl

CELL = "cell"
CELL_SHAPE = tuple(len(values) for values in CALENDAR_RANGES.values())
CELL_COUNT = prod(CELL_SHAPE)

# Each cell's rows are hashed into bags. Each tree samples whole bags, which allows row subsampling
# without retaining the individual rows.
BAG = "sample_bag"
BAGS = 10
CELL_SUM_COLUMNS = {
    CELL: "int",
    BAG: "int",
    "rows": "bigint",
    "total": "double",
    "squares": "double",
}
_FIT_COLUMNS = {
    "forecasts": "array<double>",
    "cell_rows": "array<bigint>",
    "train_rows": "bigint",
    "train_mean": "double",
}


def cell_formula(**overrides: int) -> str:
    """Return a SQL expression for a row's cell index. `overrides` replaces feature columns with constants.

    As in any tree, fractional values are rounded down and out-of-range values are clamped.
    """
    formula = "0"
    for name, values in CALENDAR_RANGES.items():
        first, last = values[0], values[-1]
        clamped = f"CASE WHEN `{name}` < {first} THEN {first} WHEN `{name}` > {last} THEN {last} ELSE `{name}` END"
        formula = f"({formula}) * {len(values)} + int({overrides.get(name, clamped)}) - {first}"
    return formula


def all_cells(spark: SparkSession) -> DataFrame:
    """Return every combination of the calendar features."""
    cells = spark.range(1, numPartitions=1)
    for name, values in CALENDAR_RANGES.items():
        cells = cells.withColumn(
            name, F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))
        )
    return cells.drop("id")


class CalendarModel(FormulaModel):
    """Lookup model whose `forecasts` array stores the ensemble prediction for each cell."""

    def formula(self) -> str:
        forecasts = ",".join(
            map(repr, self.fitted("forecasts").reshape(CELL_COUNT).tolist())
        )
        # A single string is constant-folded into an array; 2,016 literals would slow down every optimizer rule.
        return f"CAST(split('{forecasts}', ',') AS array<double>)[{cell_formula()}]"


@dataclass(eq=False)
class CalendarTrees(SharedPassEstimator):
    label: str = TARGET
    boosting: BoostingParams = BoostingParams()

    def fit_each(self, df: DataFrame, sets: RowSets) -> dict[Hashable, CalendarModel]:
        models = self.fit_few(explode_row_sets(self.with_bag(df), sets), SET_INDEX)
        require_rows(sets, models)
        return {name: models[index] for index, name in enumerate(sets)}

    def fit_few(self, df: DataFrame, key: str) -> dict[Hashable, CalendarModel]:
        """Fit one model per value of a low-cardinality key and collect the models to the driver."""
        model_rows = self.fit_by(df, [key]).select(key, "forecasts").collect()
        return {
            value: CalendarModel(CALENDAR, forecasts=forecasts)
            for value, forecasts in model_rows
        }

    def fit_by(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Fit one independent model per group. See `fit_cell_sums` for the output columns."""
        return self.fit_cell_sums(self.cell_sums(df, by), by)

    def with_bag(self, df: DataFrame) -> DataFrame:
        if BAG in df.columns:
            return df
        return df.withColumn(
            BAG, F.pmod(row_hash(df, self.boosting.seed), F.lit(BAGS)).cast("int")
        )

    def cell_sums(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute sufficient statistics by cell and bag. The results are additive across batches."""
        label = F.col(self.label).cast("double")
        return (
            self.with_bag(df)
            .where(label.isNotNull())
            .groupBy(*by, F.expr(cell_formula()).alias(CELL), BAG)
            .agg(
                F.count("*").alias("rows"),
                F.sum(label).alias("total"),
                F.sum(label * label).alias("squares"),
            )
        )

    def fit_cell_sums(self, sums: DataFrame, by: Sequence[str]) -> DataFrame:
        """Fit each group, returning per-cell `forecasts` and `cell_rows`, plus `train_rows` and `train_mean`."""
        boosting = self.boosting

        def fit_group(key: tuple, bag_stats: pd.DataFrame) -> pd.DataFrame:
            *_, forecasts = _staged_forecasts(bag_stats, boosting)
            cell_rows = _sum_by_cell(bag_stats, "rows").astype(np.int64)
            row_count = cell_rows.sum()
            return pd.DataFrame(
                [
                    (
                        *key,
                        forecasts,
                        cell_rows,
                        row_count,
                        bag_stats["total"].sum() / row_count,
                    )
                ]
            )

        dtypes = dict(sums.dtypes)
        # Fitting is CPU-heavy on little data, so AQE must not coalesce the groups into one task.
        spark = sums.sparkSession
        num_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            4 * spark.sparkContext.defaultParallelism,
        )
        grouped = sums.repartition(num_tasks, *by).groupBy(*by)
        return grouped.applyInPandas(
            fit_group, to_ddl({key: dtypes[key] for key in by} | _FIT_COLUMNS)
        )

    def error_curve(self, df: DataFrame, is_train: Column) -> DataFrame:
        """Return training and test RMSE after each tree. Rows where `is_train` is false form the test set."""
        boosting = self.boosting

        def compute_curve(bag_stats: pd.DataFrame) -> pd.DataFrame:
            splits = [bag_stats[bag_stats["trains"]], bag_stats[~bag_stats["trains"]]]
            counts, totals, squares = (
                np.array([_sum_by_cell(split, name) for split in splits])
                for name in ("rows", "total", "squares")
            )
            split_sizes = counts.sum(axis=1).astype(np.int64)
            curve = []
            for num_trees, forecasts in enumerate(
                _staged_forecasts(splits[0], boosting), start=1
            ):
                squared_errors = (
                    squares - 2 * forecasts * totals + forecasts**2 * counts
                ).sum(axis=1)
                curve.append(
                    (
                        num_trees,
                        *split_sizes,
                        *np.sqrt(np.maximum(squared_errors, 0) / split_sizes),
                    )
                )
            return pd.DataFrame(curve)

        sums = self.cell_sums(
            self.with_bag(df).withColumn("trains", is_train), ["trains"]
        )
        schema = "trees int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double"
        # The single group has at most 2 * CELL_COUNT * BAGS rows, regardless of input size.
        return sums.groupBy().applyInPandas(compute_curve, schema)


def _sum_by_cell(bag_stats: pd.DataFrame, column: str) -> np.ndarray:
    return np.bincount(bag_stats[CELL], bag_stats[column], CELL_COUNT)


def _histogram(
    bins: np.ndarray, nodes: np.ndarray, level: int, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights by (node, feature, value) for one tree level."""
    num_bins = max(CELL_SHAPE)
    sums = np.array(
        [
            np.bincount(nodes * num_bins + feature, weights, num_bins << level)
            for feature in bins
        ]
    )
    return sums.reshape(len(bins), -1, num_bins).swapaxes(0, 1)


def _staged_forecasts(
    bag_stats: pd.DataFrame, boosting: BoostingParams
) -> Iterator[np.ndarray]:
    """Yield the forecast for every cell after each boosting iteration."""
    bag_counts, totals = np.zeros((2, BAGS, CELL_COUNT))
    (
        bag_counts[bag_stats[BAG], bag_stats[CELL]],
        totals[bag_stats[BAG], bag_stats[CELL]],
    ) = (bag_stats["rows"], bag_stats["total"])
    cell_bins = np.indices(CELL_SHAPE, np.uint8).reshape(len(CELL_SHAPE), CELL_COUNT)
    rng = np.random.default_rng(boosting.seed)
    forecasts = np.full(CELL_COUNT, totals.sum() / bag_counts.sum())

    for columns in boosting.columns_by_tree(len(CELL_SHAPE)):
        sample_mask = rng.random(bag_counts.shape, np.float32) < boosting.row_sample
        counts = (bag_counts * sample_mask).sum(axis=0)
        residuals = (totals * sample_mask).sum(axis=0) - counts * forecasts
        bins, nodes = cell_bins[columns], init_root_nodes(CELL_COUNT)
        for level in range(boosting.depth):
            features, cuts, _ = boosting.best_splits(
                *(_histogram(bins, nodes, level, w) for w in (counts, residuals))
            )
            nodes = route_to_children(bins, nodes, features, cuts)
        forecasts = (
            forecasts
            + boosting.leaf_steps(
                np.bincount(nodes, counts), np.bincount(nodes, residuals)
            )[nodes]
        )
        yield forecasts

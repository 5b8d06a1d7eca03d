"""Exact quantiles computed from histograms, sorting each group's distinct values instead of its rows."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.joins import join_null_safe
from tillcast.operators.mix import sum_by

FREQUENCY = "frequency"


def histogram(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Count the `frequency` of each value per group, excluding nulls and NaN."""
    return (
        rows.dropna(subset=[value])
        .groupBy(*by, value)
        .agg(F.count("*").alias(FREQUENCY))
    )


def interpolated_quantiles(
    rows: DataFrame, value: str, by: Sequence[str], /, **probs: float
) -> DataFrame:
    """Compute one quantile column per keyword in `probs`, interpolating linearly between the two nearest rows.

    All of a group's distinct values go into one window partition. This suits counts, whose cardinality stays
    low regardless of the number of rows. For high-cardinality measures, see `discrete_quantiles`.
    """
    group_window = Window.partitionBy(*by)
    ranked = histogram(rows, value, by).withColumns(
        {
            "_through": F.sum(FREQUENCY).over(group_window.orderBy(value)),
            "_all": F.sum(FREQUENCY).over(group_window),
        }
    )

    def quantile(prob: float) -> Column:
        position = (F.col("_all") - 1) * prob
        lower, upper = (
            _value_at(value, round_fn(position)).cast("double")
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.min(position % 1)

    return ranked.groupBy(*by).agg(
        *(quantile(prob).alias(name) for name, prob in probs.items())
    )


def discrete_quantiles(
    rows: DataFrame, value: str, by: Sequence[str], band: float, /, **probs: float
) -> DataFrame:
    """For each probability, return the group's smallest value whose cumulative fraction of rows reaches it.

    Cumulative counts are computed within buckets of width `band`, then offset by the row count of the lower
    buckets, so this scales to any number of distinct values per group.
    """
    keys = [*by, "_band"]
    group_window = Window.partitionBy(*by)
    bucketed = histogram(rows, value, by).withColumn(
        "_band", F.floor(F.col(value) / band)
    )
    offsets = sum_by(bucketed, keys, _size=FREQUENCY).select(
        *keys,
        (F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size")).alias(
            "_before"
        ),
        F.sum("_size").over(group_window).alias("_all"),
    )
    bucket_ranks = bucketed.withColumn(
        "_within", F.sum(FREQUENCY).over(Window.partitionBy(*keys).orderBy(value))
    )
    ranked = join_null_safe(bucket_ranks, offsets, keys).withColumn(
        "_through", F.col("_before") + F.col("_within")
    )

    def quantile(prob: float) -> Column:
        return _value_at(value, F.ceil(F.col("_all") * Decimal(str(prob))) - 1)

    return ranked.groupBy(*by).agg(
        *(quantile(prob).alias(name) for name, prob in probs.items())
    )


def _value_at(value: str, index: Column) -> Column:
    """Aggregate a cumulative histogram to the value at zero-based position `index` of the sorted rows."""
    return F.min(F.when(F.col("_through") > index, F.col(value)))

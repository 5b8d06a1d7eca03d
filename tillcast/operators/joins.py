"""Join per-key results back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 64
MAX_BROADCAST_ROWS = 200_000


def join_with_salting(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    fact_count: int | None = None,
) -> DataFrame:
    """Inner join `df` to `lookup_df`, which has one row per key. Unmatched rows are dropped.

    `lookup_df` grows with the number of keys, so skewed keys are salted into `SALT_BUCKETS` buckets by
    hashing `spread_by`, and AQE splits any partition that is still too large. The join is null-safe.

    For an aggregate, Spark picks the join strategy once it knows the size. For a stored table it would use
    the size before salting, so pass `fact_count`, the row count of `lookup_df`, to pick the strategy here.
    """
    if not on:
        return with_scalars(df, lookup_df)
    if fact_count is not None and fact_count <= MAX_BROADCAST_ROWS:
        return join_null_safe(df, F.broadcast(lookup_df), on)
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS)).cast("int")
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    if fact_count is not None:
        replicated = replicated.hint("merge")
    return join_null_safe(salted, replicated, [*on, "_salt"]).drop("_salt")


def with_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery."""
    subquery = scalars_df.select(F.struct(*scalars_df.columns)).scalar()
    return (
        df.withColumn("_scalars", subquery).select("*", "_scalars.*").drop("_scalars")
    )


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, treating null join keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions).drop(
        *right_aliases.values()
    )

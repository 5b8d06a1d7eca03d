"""DataFrame utilities shared by several operators. None of them runs Python on the executors."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillcast.sources.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
MIN_FILE_ROWS = 50_000
RANGES_PER_PARTITION = 8


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any existing columns with the same names."""
    struct_col = unique_column_name(rows, "fields")
    nested = rows.withColumn(struct_col, struct)
    return nested.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in nested.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def document_key() -> Column:
    """Return a composite key of id and text hash that distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def materialize_compact(rows: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce and materialize a narrow DataFrame of at most `max_rows` rows, to avoid writing many small files."""
    num_partitions = max(
        max_rows // MIN_FILE_ROWS, rows.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(rows.coalesce(num_partitions))


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table with a few fixed-width columns per document, for joining to the texts.

    The table is broadcast if it has at most `MAX_BROADCAST_ROWS` rows. Otherwise the join shuffles, and since both
    sides are plain scans, adaptive query execution (AQE) can split skewed partitions.
    """
    lookup = materialize(rows)
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def hash_sample(rows: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    """Sample about `size` rows, never more, by hashing the `by` columns. Return all rows if there are at most `size`."""
    bucket = F.pmod(F.xxhash64(*by), F.lit(max(rows.count(), 1)))
    return rows.filter(bucket < size).orderBy(F.xxhash64(*by)).limit(size)


def filter_top_values(rows: DataFrame, level: str, limit: int) -> DataFrame:
    """Keep up to `limit` rows with the highest values in the integer column `level`, without splitting ties.

    The cutoff comes from a histogram, which avoids merging every partition's top rows in a single task.
    """
    histogram = (
        rows.groupBy(level)
        .agg(F.count("*"))
        .orderBy(F.desc(level))
        .limit(limit + 1)
        .collect()
    )
    cumulative_counts = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            value
            for (value, _), count in zip(histogram, cumulative_counts)
            if count > limit
        ),
        None,
    )
    return rows if cutoff is None else rows.filter(F.col(level) > cutoff)


def binary_search_rank(key: Sequence[Column], marks: DataFrame) -> Column:
    """Count the rows of the small table `marks` that sort at or before `key`, using a JVM-side binary search."""
    field_names = [f"part{i}" for i in range(len(key))]
    marks = marks.toDF(*field_names)
    num_bounds, bounds_json = marks.agg(
        F.count("*"), F.to_json(F.sort_array(F.collect_list(F.struct(*field_names))))
    ).first()
    sorted_bounds = F.sort_array(
        F.from_json(F.lit(bounds_json), ArrayType(marks.schema))
    )
    search_key = F.struct(
        *(column.alias(name) for column, name in zip(key, field_names))
    )
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(max(num_bounds.bit_length(), 1))))
    )

    def advance(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_bounds, rank + step - 1) <= search_key, rank + step
        ).otherwise(rank)

    return F.aggregate(steps, F.lit(0), advance)


def with_running_total(
    rows: DataFrame, order: Sequence[str], weight: Column, name: str
) -> tuple[DataFrame, int]:
    """Add a running total of `weight` that excludes the current row. Return the DataFrame and the grand total.

    The sort key is split into ranges, each summed in its own window partition, and only one total per range is
    collected to the driver. The range boundaries do not affect the result. The output is range-partitioned by `order`.
    """
    spark = rows.sparkSession
    range_col = unique_column_name(rows, "key_range")
    # Sampling by the last column (the tiebreaker) lets Spark compute the others for the sampled rows only.
    boundaries = hash_sample(
        rows.select(*order),
        order[-1:],
        RANGES_PER_PARTITION * shuffle_partitions(spark),
    )
    bucketed = rows.withColumn(
        range_col, binary_search_rank([F.col(column) for column in order], boundaries)
    )
    range_totals = dict(bucketed.groupBy(range_col).agg(F.sum(weight)).collect())
    *offsets, total = accumulate(
        (range_totals.get(i, 0) for i in range(max(range_totals, default=0) + 1)),
        initial=0,
    )
    window = (
        Window.partitionBy(range_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col(range_col)
    )
    result = bucketed.repartitionByRange(range_col).withColumn(
        name, range_offset + F.sum(weight).over(window) - weight
    )
    return result.drop(range_col), total

"""Hilbert-curve sharding, so that a filter on any of the clustering columns can skip most files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.llm.arrays import flatten_to_numpy
from tillcast.llm.frames import (
    binary_search_rank,
    unique_column_name,
    with_running_total,
)
from tillcast.sources.files import join_path
from tillcast.sources.workspace import materialize


@dataclass(frozen=True)
class Shards:
    """Stored shards: their `rows` and a `manifest` of per-file min (`low`) and max (`high`) values for each dimension."""

    rows: DataFrame
    manifest: DataFrame

    def files_within(self, ranges: Mapping[str, tuple]) -> DataFrame:
        """Prune the manifest to files that may contain rows within each given dimension's inclusive `(low, high)` range."""
        candidates = self.manifest
        for name, (low, high) in ranges.items():
            candidates = candidates.filter(
                (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
            )
        return candidates


def assign_shards(
    documents: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = 8
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot`, and return the rows partitioned and sorted in Hilbert order.

    Each dimension is quantised into `2 ** bits` equal-frequency cells. Rows are sorted by their cell's Hilbert
    index, then by `doc_id`, and split into contiguous shards whose sizes differ by at most one. `slot` is the
    zero-based position within a shard. The result is independent of the input partitioning, and a skewed cell is
    split across shards like any other part of the curve.

    Nulls sort first in both dimensions and ids. Duplicate rows get adjacent slots. With fewer rows than shards,
    some shards are empty. Other columns are preserved, unless they share a name with one of the three added columns.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be a shard, and the curve index must have 1 to 63 bits"
        )

    @F.arrow_udf("long")
    def curve_index(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(flatten_to_numpy(cells).reshape(-1, len(dimensions)), bits)
        )

    cell_cols = run_concurrently(
        documents.sparkSession,
        {
            name: partial(_quantise_dimension, documents, name, bits)
            for name in dimensions
        },
    )
    indexed = documents.withColumn(
        "curve_index", curve_index(F.array(*(cell_cols[name] for name in dimensions)))
    )
    rank_col = unique_column_name(indexed, "curve_rank")
    ranked, row_count = with_running_total(
        indexed, ["curve_index", "doc_id"], F.lit(1), rank_col
    )
    return (
        ranked.withColumn(
            "shard", F.expr(f"int({rank_col} * {num_shards} div {max(row_count, 1)})")
        )
        .withColumn(
            "slot",
            F.expr(
                f"{rank_col} - (bigint(shard) * {row_count} + {num_shards - 1}) div {num_shards}"
            ),
        )
        .drop(rank_col)
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(
    documents: DataFrame,
    output_dir: str,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = 8,
) -> Shards:
    """Write the result of `assign_shards` to a new directory, shuffling the text only once.

    Each file under `rows/shard=N` covers a contiguous range of the curve, and `manifest` lists the files.
    """
    spark = documents.sparkSession
    rows_path = join_path(output_dir, "rows")
    assigned = assign_shards(documents, dimensions, num_shards, bits)
    assigned.write.partitionBy("shard").parquet(rows_path, compression="zstd")
    stored = spark.read.schema(assigned.schema).parquet(rows_path)
    file_points = stored.select(
        F.input_file_name().alias("file"), "shard", F.struct(*dimensions).alias("point")
    )
    min_max_cols = [
        F.struct(
            *(agg_func(F.col("point")[name]).alias(name) for name in dimensions)
        ).alias(bound)
        for bound, agg_func in (("low", F.min), ("high", F.max))
    ]
    manifest = file_points.groupBy("file", "shard").agg(
        F.count("*").alias("rows"), *min_max_cols
    )
    manifest.write.parquet(join_path(output_dir, "manifest"))
    return Shards(stored, spark.read.parquet(join_path(output_dir, "manifest")))


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code: decode by XORing each with the previous bit of the index.
            index = index << 1 | ((axis >> level) ^ index) & 1
    return index


def _quantise_dimension(documents: DataFrame, dimension: str, bits: int) -> Column:
    """Map a dimension's values to cell indices, using exact quantiles computed from the value counts as boundaries."""
    counts = materialize(
        documents.groupBy(F.col(dimension).alias("value")).agg(
            F.count("*").alias("rows")
        )
    )
    cumulative_counts, total = with_running_total(
        counts, ["value"], F.col("rows"), "before"
    )

    def count_quantiles_below(rank_expr: str) -> Column:
        return F.expr(
            f"int((({rank_expr}) * {1 << bits} + {total - 1}) div {max(total, 1)})"
        )

    num_quantiles = count_quantiles_below("before + rows") - count_quantiles_below(
        "before"
    )
    return (
        binary_search_rank(
            [F.col(dimension)],
            cumulative_counts.select(F.explode(F.array_repeat("value", num_quantiles))),
        )
        - 1
    )

"""Count how many of each document's shingles occur in any other document.

This bounds a document's overlap with the coarsest possible group: the rest of the corpus. Most shingles are unique
to one document, so the bound prunes most documents from a similarity join at a cost of a few bytes per shingle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    flatten_to_numpy,
    to_list_array,
    parent_indices,
    run_offsets,
)
from tillcast.llm.tasks import Batches, map_text_batches
from tillcast.llm.words import shingle_sets

BUCKET_SHINGLES = 2_000_000
# Use several buckets per task to balance the load.
MIN_BUCKETS = 128

_SHUFFLE_BLOCK_SCHEMA = (
    "bucket long, lone array<int>, lone_docs array<long>, repeated array<int>, "
    "settled_docs array<long>, settled array<long>"
)


def shared_shingle_counts(
    texts: DataFrame, width: int, shingle_count: int
) -> DataFrame:
    """Return `doc_id` and `shared` for documents that share a shingle. `shingle_count` is the sum of all shingle set sizes.

    Shingles are hash-partitioned into bounded-size buckets and compared on another 32 hash bits. Collisions can only
    increase a count, so the counts are upper bounds. A shingle repeated within an input slice is counted map-side
    and shuffled once, without its document ids, so that very common shingles do not skew a bucket.
    """
    buckets = max(shingle_count // BUCKET_SHINGLES, MIN_BUCKETS)
    shuffle_blocks = map_text_batches(
        texts, partial(_build_shuffle_blocks, width, buckets), _SHUFFLE_BLOCK_SCHEMA
    )
    counts = shuffle_blocks.groupBy("bucket").applyInArrow(
        _count_shared, "doc_id long, shared long"
    )
    return counts.groupBy("doc_id").agg(F.sum("shared").alias("shared"))


def _build_shuffle_blocks(width: int, buckets: int, batches: Batches) -> Batches:
    """Emit one row per slice and bucket. Each slice's map-side counts are stored in its first row."""
    for batch in batches:
        shingles, offsets = shingle_sets(batch["text"], width)
        if not len(shingles):
            continue
        doc_ids = batch["doc_id"].to_numpy()
        doc_indices = parent_indices(offsets)
        is_repeated = _is_repeated(shingles)
        repeated = np.unique(shingles[is_repeated])
        map_side_docs, map_side_counts = np.unique(
            doc_indices[is_repeated], return_counts=True
        )

        singletons = shingles[~is_repeated]
        doc_indices = doc_indices[~is_repeated]
        singleton_buckets = (singletons >> 32) % buckets
        repeated_buckets = (repeated >> 32) % buckets
        # A stable sort preserves document order within a bucket, so the ids compress well.
        singleton_order = np.argsort(
            singleton_buckets.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        singleton_buckets = singleton_buckets[singleton_order]
        repeated_order = np.argsort(repeated_buckets)
        nonempty_buckets = np.union1d(
            singleton_buckets[run_offsets(singleton_buckets)[:-1]], repeated_buckets
        )
        singleton_offsets = np.searchsorted(
            singleton_buckets, [*nonempty_buckets, buckets]
        )
        repeated_offsets = np.searchsorted(
            repeated_buckets[repeated_order], [*nonempty_buckets, buckets]
        )
        map_side_offsets = np.append(
            0, np.full(len(nonempty_buckets), len(map_side_counts))
        )
        yield pa.record_batch(
            {
                "bucket": nonempty_buckets,
                "lone": to_list_array(
                    singletons[singleton_order].astype(np.int32), singleton_offsets
                ),
                "lone_docs": to_list_array(
                    doc_ids[doc_indices[singleton_order]], singleton_offsets
                ),
                "repeated": to_list_array(
                    repeated[repeated_order].astype(np.int32), repeated_offsets
                ),
                "settled_docs": to_list_array(doc_ids[map_side_docs], map_side_offsets),
                "settled": to_list_array(map_side_counts, map_side_offsets),
            }
        )


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    singletons = []
    singleton_doc_ids = []
    repeated = np.zeros(0, np.int32)
    for batch in batches:
        singletons.append(flatten_to_numpy(batch["lone"]))
        singleton_doc_ids.append(flatten_to_numpy(batch["lone_docs"]))
        repeated = np.union1d(repeated, flatten_to_numpy(batch["repeated"]))
        yield pa.record_batch(
            {
                "doc_id": flatten_to_numpy(batch["settled_docs"]),
                "shared": flatten_to_numpy(batch["settled"]),
            }
        )
    is_shared = _is_repeated(np.concatenate([repeated, *singletons]))[len(repeated) :]
    doc_ids, counts = np.unique(
        np.concatenate(singleton_doc_ids)[is_shared], return_counts=True
    )
    yield pa.record_batch({"doc_id": doc_ids, "shared": counts})


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    run_lengths = np.diff(run_offsets(values[order]))
    is_repeated = np.empty(len(values), bool)
    is_repeated[order] = np.repeat(run_lengths > 1, run_lengths)
    return is_repeated

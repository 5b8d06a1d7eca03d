"""An exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, VLDB 2021).

Similar sets are grouped, and each group stores the union of its shingles. A set's overlap with that union is an upper
bound on its overlap with any member, so members are compared only against sets whose bound meets the threshold.
Grouping quality affects performance but not correctness.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import lengths_to_offsets, to_list_array, mix64, concat_ranges
from tillcast.llm.components import connected_components
from tillcast.llm.frames import materialize_lookup, materialize_compact
from tillcast.llm.shared_shingles import shared_shingle_counts
from tillcast.llm.tasks import Batches, map_text_batches, apply_text_udf
from tillcast.llm.words import shingle_sets
from tillcast.sources.workspace import materialize, release_materialized

SKETCH_SIZE = 9
# Target group size in shingles. Each member adds an overhead of MEMBER_SHINGLES, which also bounds the member count.
GROUP_SHINGLES = 1 << 18
MEMBER_SHINGLES = 1 << 9
PRODUCT_COLUMNS = 1 << 13

_SUMMARY_SCHEMA = "size long, digest struct<high: long, low: long>, sketch array<long>"
_GROUPS_SCHEMA = "group long, union array<long>, members array<long>, sizes array<long>, copies array<long>, holds binary"
_LINKS_SCHEMA = "doc_id long, anchor long, links long"


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    group_shingles: int = GROUP_SHINGLES,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least `percent`.

    Each set contains the 64-bit hashes of the distinct `width`-word shingles in the full `text`. Words are split on
    ASCII whitespace, with A-Z lowercased. Returns, for each row, `doc_id`, `n_shingles`, `component_id` (the smallest
    id in its connected component) and `n_links`. Identical sets are deduplicated before comparison, and document
    pairs are never enumerated. Large near-duplicate clusters are split into groups that are compared as matrices.

    A text with fewer than `width` words is a single shingle. A null or blank text has an empty set and no links.
    Duplicate rows link to each other. Rows that share an id are one node of the graph, and rows with a null id
    are dropped. Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent above 0 and at most 100")
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    summary = apply_text_udf(
        partial(_summarise_shingle_sets, width), _SUMMARY_SCHEMA
    ).alias("summary")
    summaries = materialize(
        texts.select("doc_id", summary).select("doc_id", "summary.*")
    )
    distinct_sets = (
        summaries.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    doc_count, shingle_count = summaries.agg(F.count("*"), F.sum("size")).first()
    distinct_sets = materialize_compact(distinct_sets, doc_count)

    shared_counts = shared_shingle_counts(texts, width, shingle_count or 0)
    candidates = summaries.join(shared_counts, "doc_id").filter(
        100 * F.col("shared") >= percent * F.col("size")
    )
    candidates = candidates.join(distinct_sets, ["doc_id", "digest"]).select(
        "doc_id", "digest", "size", "copies", "sketch"
    )
    assigned_texts = texts.join(
        materialize_lookup(
            _assign_groups(
                materialize_compact(candidates.distinct(), doc_count),
                doc_count,
                group_shingles,
            )
        ),
        "doc_id",
    )
    groups = assigned_texts.repartition("group").sortWithinPartitions("group", "doc_id")
    groups = materialize(
        map_text_batches(groups, partial(_build_groups, width), _GROUPS_SCHEMA)
    )

    links = materialize(
        _candidate_group_pairs(groups, percent).mapInArrow(
            partial(_verify_group_pairs, percent), _LINKS_SCHEMA
        )
    )
    roots = connected_components(links.select("doc_id", "anchor")).withColumnRenamed(
        "node", "doc_id"
    )
    set_components = (
        distinct_sets.join(roots, "doc_id", "left")
        .join(
            links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .selectExpr(
            "digest",
            "coalesce(root, doc_id) AS root",
            "copies - 1 + coalesce(links, 0) AS links",
        )
    )
    set_components = materialize_compact(set_components, doc_count)
    release_materialized(distinct_sets, groups, links)
    # Both join sides are materialized, so AQE can split partitions skewed by heavily duplicated texts.
    return summaries.join(set_components, "digest", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_components` cluster, preserving the input schema.

    Rows with no words or a null id have no links and are always kept. Other duplicate rows are deduplicated.
    """
    components = materialize(
        jaccard_components(documents, width, percent).filter("n_links > 0")
    )
    linked_ids = components.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min("component_id").alias("component_id")
    )
    excluded_ids = materialize_lookup(
        linked_ids.filter("component_id < doc_id OR rows > 1").select("doc_id")
    )
    deduplicated = documents.join(excluded_ids, "doc_id", "left_anti")
    duplicate_root_ids = materialize_lookup(
        linked_ids.filter("component_id = doc_id AND rows > 1").select("doc_id")
    )
    if not duplicate_root_ids.isEmpty():
        deduplicated = deduplicated.union(
            documents.join(duplicate_root_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduplicated.select(
        *(f"`{name.replace('`', '``')}`" for name in documents.columns)
    )


@dataclass(frozen=True)
class _Group:
    """A group of shingle sets and their sorted `union`. Bit j of row i in `holds` is set if member i has `union[j]`."""

    union: np.ndarray
    members: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    holds: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> Self:
        arrays = [
            row[name].values.to_numpy()
            for name in ("union", "members", "sizes", "copies")
        ]
        return cls(
            *arrays,
            np.frombuffer(row["holds"].as_buffer(), np.uint8).reshape(
                len(row["members"]), -1
            ),
        )

    def columns(self, indices: np.ndarray) -> np.ndarray:
        """Return the 0/1 member-by-shingle matrix for the given indices into `union`."""
        return self.holds[:, indices >> 3] >> (7 - indices & 7).astype(np.uint8) & 1


def _summarise_shingle_sets(width: int, texts: pa.Array) -> pa.StructArray:
    """Compute each shingle set's size, 128-bit digest and bottom-k sketch."""
    shingles, offsets = shingle_sets(texts, width)
    sizes = np.diff(offsets)
    digest_halves = [
        np.diff(lengths_to_offsets(hashes)[offsets])
        for hashes in (shingles, mix64(shingles))
    ]
    sketch_sizes = np.minimum(sizes, SKETCH_SIZE)
    sketches = to_list_array(
        shingles[concat_ranges(offsets[:-1], sketch_sizes)],
        lengths_to_offsets(sketch_sizes),
    )
    digests = pa.StructArray.from_arrays(digest_halves, ["high", "low"])
    return pa.StructArray.from_arrays(
        [sizes, digests, sketches], ["size", "digest", "sketch"]
    )


def _assign_groups(sets: DataFrame, max_sets: int, group_shingles: int) -> DataFrame:
    """Group sets by a blocking key: the smallest sketch hash whose frequency is close to the sketch's median.

    This skips rare shingles (document-specific edits) and frequent ones (boilerplate), so near-duplicates usually
    get the same key. Oversized blocks are hash-partitioned into several groups.
    """
    sketch_hashes = sets.select(
        "doc_id", "digest", "size", "copies", F.explode("sketch").alias("shingle")
    )
    frequencies = materialize_compact(
        sketch_hashes.groupBy("shingle").agg(F.count("*").alias("holders")),
        SKETCH_SIZE * max_sets,
    )
    keyed_sets = materialize_compact(
        sketch_hashes.join(frequencies, "shingle")
        .groupBy("doc_id", "digest", "size", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("sketch")
        )
        .withColumn("typical", F.expr("sketch[size(sketch) div 2].holders"))
        .withColumn(
            "sketch",
            F.expr(
                "filter(sketch, s -> s.holders < 2 * typical AND typical < 2 * s.holders)"
            ),
        )
        .select(
            "doc_id",
            "digest",
            "size",
            "copies",
            F.array_min("sketch.shingle").alias("family"),
        ),
        max_sets,
    )
    split_counts = keyed_sets.groupBy("family").agg(
        F.ceil(F.sum(F.col("size") + MEMBER_SHINGLES) / group_shingles).alias("parts")
    )
    group_id = F.xxhash64("family", F.pmod(F.xxhash64("digest"), "parts")).alias(
        "group"
    )
    return keyed_sets.join(
        materialize_compact(split_counts, max_sets), "family"
    ).select("doc_id", "digest.high", "copies", group_id)


def _build_groups(width: int, batches: Batches) -> Batches:
    """Aggregate texts into one row per group. The input must be sorted by group."""

    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            shingles, offsets = shingle_sets(batch["text"], width)
            columns = (
                batch[name].to_pylist()
                for name in ("group", "high", "doc_id", "copies")
            )
            # Check the digest to filter out other texts that share the selected document's id.
            yield from (
                row
                for row in zip(*columns, np.split(shingles, offsets[1:-1]))
                if row[-1].sum() == row[1]
            )

    buffer, buffered_shingles = [], 0
    for group_id, rows in groupby(iter_members(), lambda row: row[0]):
        _, _, doc_ids, copies, sets = zip(*{row[1]: row for row in rows}.values())
        sizes = [len(shingles) for shingles in sets]
        union, union_idx = np.unique(np.concatenate(sets), return_inverse=True)
        membership = np.zeros((len(sets), len(union)), bool)
        membership[np.repeat(np.arange(len(sets)), sizes), union_idx] = True
        buffer.append(
            (
                group_id,
                union,
                doc_ids,
                sizes,
                copies,
                np.packbits(membership, axis=1).tobytes(),
            )
        )
        buffered_shingles += len(union) + MEMBER_SHINGLES
        if buffered_shingles >= GROUP_SHINGLES:
            yield _to_record_batch(buffer, _GROUPS_SCHEMA)
            buffer, buffered_shingles = [], 0
    if buffer:
        yield _to_record_batch(buffer, _GROUPS_SCHEMA)


def _candidate_group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Return (`query`, `target`) group pairs that pass the prefix filter, plus self-pairs for multi-member groups.

    Each row of the token-group matrix maps a shingle to the groups that contain it. Rows with the same groups share
    a `pattern`, which is used as the join key so that they are joined only once.
    """
    postings = groups.select("group", F.explode("union").alias("shingle"))
    matrix = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.bit_xor("group").alias("pattern")
    )
    shared = postings.join(
        materialize(matrix.filter("holders > 1")), "shingle"
    ).groupBy("group")
    shared = shared.agg(
        F.sort_array(F.collect_list(F.struct("holders", "pattern", "shingle"))).alias(
            "shared"
        )
    )
    queries = groups.select("group", F.struct(*groups.columns).alias("query"))
    probes = queries.join(shared, "group").mapInArrow(
        partial(_prefix_filter_patterns, percent), "group long, pattern long"
    )
    probes = materialize(probes)
    candidate_pairs = probes.join(
        probes.withColumnRenamed("group", "other"), "pattern"
    ).filter("group < other")
    targets = queries.withColumnsRenamed({"group": "other", "query": "target"})
    cross_pairs = (
        candidate_pairs.select("group", "other")
        .distinct()
        .join(queries, "group")
        .join(targets, "other")
    )
    self_pairs = queries.filter(F.size("query.members") > 1).withColumn(
        "target", F.col("query")
    )
    return cross_pairs.select("query", "target").union(
        self_pairs.select("query", "target")
    )


def _prefix_filter_patterns(percent: int, batches: Batches) -> Batches:
    """Apply prefix filtering to select the matrix patterns that each group must probe.

    The threshold implies a minimum overlap. With shingles in a global order, rarest first, the prefixes of two
    matching sets must therefore share at least one shingle (Chaudhuri, Ganti and Kaushik, ICDE 2006).
    """
    for batch in batches:
        probes = []
        for row, shared in zip(batch["query"], batch["shared"]):
            group = _Group.read(row)
            _, patterns, shingles = (
                field.to_numpy() for field in shared.values.flatten()
            )
            prefix_mask = np.zeros(len(shingles), bool)
            for size, membership in zip(
                group.sizes, group.columns(np.searchsorted(group.union, shingles))
            ):
                shingle_idx = np.flatnonzero(membership)
                min_overlap = -(-percent * size // 100)
                prefix_mask[
                    shingle_idx[: max(len(shingle_idx) - min_overlap + 1, 0)]
                ] = True
            probes += [
                (row["group"].as_py(), pattern)
                for pattern in np.unique(patterns[prefix_mask]).tolist()
            ]
        if probes:
            yield _to_record_batch(probes, "group long, pattern long")


def _verify_group_pairs(percent: int, batches: Batches) -> Batches:
    for batch in batches:
        links = []
        for query, target in zip(batch["query"], batch["target"]):
            links += _find_links(
                _Group.read(query),
                _Group.read(target),
                query["group"] == target["group"],
                percent,
            )
        if links:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*links)],
                ["doc_id", "anchor", "links"],
            )


def _find_links(
    query: _Group, target: _Group, is_self_pair: bool, percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ids, local component roots (smallest reachable ids) and link counts of the linked members."""
    _, query_idx, target_idx = np.intersect1d(
        query.union, target.union, assume_unique=True, return_indices=True
    )
    query_matrix = query.columns(query_idx)
    is_candidate = (
        100 * query_matrix.sum(axis=1, dtype=np.int64) >= percent * query.sizes
    )
    if not is_candidate.any():
        return
    query_matrix, target_matrix = query_matrix[is_candidate], target.columns(target_idx)
    overlap = np.zeros((len(query.members), len(target.members)), np.int64)
    for start in range(0, len(query_idx), PRODUCT_COLUMNS):
        left, right = (
            matrix[:, start : start + PRODUCT_COLUMNS].astype(np.float32)
            for matrix in (query_matrix, target_matrix)
        )
        overlap[is_candidate] += (left @ right.T).astype(np.int64)
    adjacency = 100 * overlap >= percent * (
        query.sizes[:, None] + target.sizes - overlap
    )
    if is_self_pair:
        np.fill_diagonal(adjacency, False)

    query_roots = query.members
    target_roots = target.members
    sentinel = np.iinfo(np.int64).max
    while True:
        target_roots = np.minimum(
            target_roots,
            np.where(adjacency, query_roots[:, None], sentinel).min(axis=0),
        )
        neighbour_roots = np.where(adjacency, target_roots, sentinel).min(axis=1)
        updated_roots = np.minimum(
            target_roots if is_self_pair else query_roots, neighbour_roots
        )
        if np.array_equal(updated_roots, query_roots):
            break
        query_roots = updated_roots
    sides = [
        (query.members, query_roots, adjacency @ target.copies),
        (target.members, target_roots, query.copies @ adjacency),
    ]
    for members, roots, link_counts in sides[: 1 if is_self_pair else 2]:
        yield members[link_counts > 0], roots[link_counts > 0], link_counts[
            link_counts > 0
        ]


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.record_batch([pa.array(column) for column in zip(*rows)], names)

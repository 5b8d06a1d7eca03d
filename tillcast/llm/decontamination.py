"""Benchmark decontamination by fuzzy matching that tolerates word substitutions, insertions and deletions."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import to_list_array, concat_ranges, run_offsets
from tillcast.llm.frames import unique_column_name
from tillcast.llm.tasks import apply_text_udf, broadcast_with_code
from tillcast.llm.words import Words, split_alphanumeric, ngram_hashes
from tillcast.sources.workspace import materialize, release_materialized

BLOCK_BYTES = 16 << 20
_MATCHES_TYPE = "array<struct<item_id: long, distance: long, start: long, end: long>>"


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    output_col: str = "matches",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add an array column of the benchmark items (`item_id`, `text`) found anywhere in each document's `text`.

    Matching ignores case and punctuation. An item of m words matches if some passage is within a word-level edit
    distance of k = m * error_percent // 100. By the pigeonhole principle, that passage contains one of k + 1 disjoint
    pieces of the item verbatim, so looking up the pieces and verifying around each hit gives no false negatives. Each
    match has the `item_id`, the minimum `distance`, and the `start` and `end` code point offsets of the first passage
    at that distance.

    The benchmark is broadcast in blocks of about `block_bytes`, with one document scan per block. A single block needs
    no shuffle. With several, each scan materializes only its matches, which are joined to the documents at the end.

    Null and empty texts have no matches. Null items and items shorter than `min_words` words are skipped, as short
    phrases are too common to indicate contamination. Benchmark items are deduplicated; documents are not. Other
    columns are preserved, except that an existing `output_col` is replaced.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )

    def search_block(block_id: int) -> Column:
        block_items = items.where(
            F.col("text").isNotNull()
            & (F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id)
        )
        index = broadcast_with_code(
            documents.sparkSession,
            PieceIndex(block_items.toArrow(), error_percent, min_words),
        )
        return apply_text_udf(lambda texts: index.value.search(texts), _MATCHES_TYPE)

    if num_blocks == 1:
        return documents.withColumn(output_col, F.sort_array(search_block(0)))
    return _with_multi_block_matches(
        documents, map(search_block, range(num_blocks)), output_col
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
) -> DataFrame:
    """Drop documents for which `with_benchmark_matches` finds a match, preserving the input schema."""
    matches_col = unique_column_name(documents, "matches")
    annotated = with_benchmark_matches(
        documents, benchmark, error_percent, min_words, matches_col
    )
    return annotated.where(F.size(matches_col) == 0).drop(matches_col)


def _with_multi_block_matches(
    documents: DataFrame, search_exprs: Iterable[Column], output_col: str
) -> DataFrame:
    """Run the block searches sequentially. Matches are keyed by text digest, so duplicate texts share one row."""
    digest_col, collected_col = (
        unique_column_name(documents, f"{output_col}_{suffix}")
        for suffix in ("digest", "gathered")
    )
    digest = F.unhex(F.sha2(F.col("text").cast("string"), 256))
    # With a plain `explode`, Spark would add a filter for empty arrays and evaluate the search UDF twice.
    scans = (
        documents.select("text", F.explode_outer(expr).alias("match")).dropna()
        for expr in search_exprs
    )
    block_matches = [
        materialize(scan.select(digest.alias(digest_col), "match")) for scan in scans
    ]
    matches = reduce(lambda acc, df: acc.union(df), block_matches).groupBy(digest_col)
    matches = materialize(
        matches.agg(F.sort_array(F.collect_set("match")).alias(collected_col))
    )
    release_materialized(*block_matches)
    joined = documents.join(matches, digest == F.col(digest_col), "left")
    return joined.withColumn(
        output_col, F.coalesce(collected_col, F.array().cast(_MATCHES_TYPE))
    ).drop(digest_col, collected_col)


class PieceIndex:
    """An inverted index from piece (word n-gram) hashes to the items of one benchmark block."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int):
        words = split_alphanumeric(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes()
        self.bounds = words.bounds
        self.lengths = np.diff(self.bounds)
        self.budgets = self.lengths * error_percent // 100
        piece_counts = np.where(self.lengths >= max(min_words, 1), self.budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        widths = self.lengths[item_idx] // piece_counts[item_idx]
        offsets = (
            concat_ranges(0, piece_counts)
            * self.lengths[item_idx]
            // piece_counts[item_idx]
        )
        self.widths = np.unique(widths).tolist()
        hashes = np.zeros(len(item_idx), np.int64)
        for width in self.widths:
            hashes[widths == width] = ngram_hashes(self.words, width)[
                (self.bounds[item_idx] + offsets)[widths == width]
            ]
        order = np.argsort(hashes)
        self.piece_items = item_idx[order]
        self.piece_offsets = offsets[order]
        self.piece_bounds = run_offsets(hashes[order])
        self.pieces = pd.Index(hashes[order][self.piece_bounds[:-1]])

    def search(self, texts: pa.Array) -> pa.ListArray:
        words = split_alphanumeric(texts)
        hashes = words.hashes()
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_idx, item_idx, start, end in self._windows(words, hashes):
            pattern = self.words[
                self.bounds[item_idx] : self.bounds[item_idx + 1]
            ].tolist()
            window = hashes[start:end].tolist()
            distance, match_end = find_closest_passage(pattern, window)
            if (
                distance
                < best_matches.get((text_idx, item_idx), [self.budgets[item_idx] + 1])[
                    0
                ]
            ):
                _, match_length = find_closest_passage(
                    pattern[::-1], window[:match_end][::-1]
                )
                best_matches[text_idx, item_idx] = (
                    distance,
                    start + match_end - match_length,
                    start + match_end - 1,
                )
        rows = np.array(
            [(*key, *match) for key, match in best_matches.items()], np.int64
        ).reshape(-1, 5)
        text_idx, item_idx, distance, first_word, last_word = rows.T
        fields = [
            self.item_ids.take(item_idx),
            distance,
            *words.character_spans(first_word, last_word),
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "distance", "start", "end"]
        )
        return to_list_array(
            matches, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    def _windows(self, words: Words, hashes: np.ndarray) -> Iterator[list[int]]:
        """Return sorted [text index, item index, start, end] word windows around piece hits, merging overlaps."""
        windows = [np.zeros((0, 4), np.int64)]
        for width in self.widths:
            hash_idx = self.pieces.get_indexer(ngram_hashes(hashes, width))
            hits = np.flatnonzero(hash_idx >= 0)
            run_start = self.piece_bounds[hash_idx[hits]]
            run_end = self.piece_bounds[hash_idx[hits] + 1]
            hits = np.repeat(hits, run_end - run_start)
            piece_idx = concat_ranges(run_start, run_end - run_start)
            text_idx = np.searchsorted(words.bounds, hits, "right") - 1
            item_idx = self.piece_items[piece_idx]
            aligned_start = hits - self.piece_offsets[piece_idx]
            start = np.maximum(
                aligned_start - self.budgets[item_idx], words.bounds[text_idx]
            )
            end = np.minimum(
                aligned_start + self.lengths[item_idx] + self.budgets[item_idx],
                words.bounds[text_idx + 1],
            )
            windows.append(np.column_stack([text_idx, item_idx, start, end]))
        merged: list[list[int]] = []
        for window in np.unique(np.concatenate(windows), axis=0).tolist():
            if merged and merged[-1][:2] == window[:2] and window[2] <= merged[-1][3]:
                merged[-1][3] = window[3]
            else:
                merged.append(window)
        return iter(merged)


def find_closest_passage(
    pattern: Sequence[int], window: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for `pattern` within `window`.

    Uses Myers' bit-parallel algorithm (JACM 1999). Bit i of `vert_pos` or `vert_neg` is set if row i of the current DP
    column differs from the row above by +1 or -1, respectively. Python's big integers allow any pattern length.
    """
    symbol_masks: defaultdict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(window, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
            if distance == 0:
                break
    return best

"""A class-based bigram language model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Texts are tokenized on ASCII whitespace, with
A-Z lowercased. An end token is appended to each text and also serves as the context for the first word.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import to_list_array, mix64, parent_indices, sum_counts_by_key
from tillcast.llm.frames import filter_top_values
from tillcast.llm.tasks import (
    Batches,
    map_text_batches,
    apply_text_udf,
    broadcast_with_code,
)
from tillcast.llm.word_classes import (
    CONTEXTS_SCHEMA,
    SHARD_CONTEXTS,
    fit_clustering,
    shard_bigram_counts,
)
from tillcast.llm.words import split_on_whitespace
from tillcast.sources.workspace import materialize

END = 0
# A token is a word's hash with its low bits replaced by a hash of the word's three-byte suffix.
SUFFIX_BUCKETS = 1 << 12
MAX_BUFFERED_WORDS = 1_000_000
MIN_SHARDS = 8

_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, log_counts double, log_classes double, unlisted array<long>"


@dataclass(frozen=True)
class FrequentWords:
    """The top tokens and their counts, in descending order. The first `clustered` each get their own clustering unit."""

    tokens: pd.Index
    counts: np.ndarray
    clustered: int

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index (-1 if absent) and clustering unit (its own, or else its suffix bucket)."""
        indices = self.tokens.get_indexer(tokens)
        return indices, np.where(
            (indices >= 0) & (indices < self.clustered),
            indices,
            self.clustered + tokens % SUFFIX_BUCKETS,
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. `vocabulary` holds every training `token` with its `count`, and stays distributed.

    A word's probability within its class is its count plus one, divided by the class's entry in `class_sizes`,
    which reserves probability mass for one unknown word.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: FrequentWords
    classes: np.ndarray
    transitions: np.ndarray
    class_sizes: np.ndarray

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Compute the total log10 probability (`score`) and per-token `perplexity` of each `text`.

        Also returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and `base_score`, an add-one smoothed
        unigram baseline. Frequent words use a map-side broadcast lookup; all others are joined with the vocabulary.

        A null or empty text is scored as a single end token. Every row is scored, including duplicates and rows with
        a null id. Other columns are ignored.
        """
        log_weights = np.log10(self.transitions / self.class_sizes)
        model_broadcast = broadcast_with_code(
            documents_df.sparkSession, (self.frequent, self.classes, log_weights)
        )
        sums = apply_text_udf(
            lambda texts: _compute_partial_scores(texts, *model_broadcast.value),
            _PARTIAL_SCORE_SCHEMA,
        ).alias("sums")
        partial_scores_df = materialize(
            documents_df.select("doc_id", sums).select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
            )
        )
        rare_scores_df = (
            partial_scores_df.select("row", F.explode("unlisted").alias("token"))
            .join(self.vocabulary, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
        score = log_counts + F.col("log_classes")
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return partial_scores_df.join(rare_scores_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )


def fit_class_model(
    documents_df: DataFrame,
    class_count: int = 32,
    clustered_words: int = 16_384,
    min_count: int = 20,
    listed_words: int = 1 << 19,
    tolerance: float = 0.01,
) -> ClassModel:
    """Count all tokens and bigrams in the `text` column and fit `class_count` word classes by exchange clustering.

    Up to `clustered_words` words with at least `min_count` occurrences are clustered individually. Rarer words have
    too few contexts, so they are grouped by suffix, which also assigns a class to unknown words. Every word keeps its
    own exact count. `listed_words` limits how many counts are broadcast and does not affect scores.

    Null and empty texts each contribute one end token, and duplicate rows are counted every time. Empty input yields
    a model with an empty vocabulary.
    """
    if class_count < 2:
        raise ValueError("there must be two classes or more")
    texts_df = documents_df.select("text")
    counts = map_text_batches(texts_df, _count_tokens, "token long, count long")
    vocabulary_df = materialize(
        counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    suffix_stats = (
        vocabulary_df.groupBy(F.pmod("token", F.lit(SUFFIX_BUCKETS)))
        .agg(F.sum("count"), F.count("*"))
        .toArrow()
    )
    suffix_ids, suffix_token_counts, suffix_word_counts = (
        column.to_numpy() for column in suffix_stats.columns
    )
    tokens, counts = _most_frequent(vocabulary_df, max(listed_words, clustered_words))
    # Also exclude words tied with the first excluded word, so the cutoff does not depend on the list's length.
    count_threshold = max(
        min_count, counts[clustered_words] + 1 if len(counts) > clustered_words else 0
    )
    frequent = FrequentWords(
        pd.Index(tokens), counts, int(np.sum(counts >= count_threshold))
    )

    num_units = frequent.clustered + SUFFIX_BUCKETS
    train_tokens = int(suffix_token_counts.sum())
    shards = max(min(train_tokens // 2, 2 * num_units**2) // SHARD_CONTEXTS, MIN_SHARDS)
    contexts_df = map_text_batches(
        texts_df,
        partial(
            _count_contexts,
            broadcast_with_code(documents_df.sparkSession, frequent),
            shards,
        ),
        CONTEXTS_SCHEMA,
    )
    clustering = fit_clustering(contexts_df, num_units, class_count, tolerance)

    word_sizes = counts[: frequent.clustered] + 1
    suffix_sizes = np.bincount(
        suffix_ids, suffix_token_counts + suffix_word_counts, SUFFIX_BUCKETS
    )
    suffix_sizes = suffix_sizes - np.bincount(
        tokens[: frequent.clustered] % SUFFIX_BUCKETS, word_sizes, SUFFIX_BUCKETS
    )
    class_sizes = (
        np.bincount(
            clustering.classes, np.concatenate([word_sizes, suffix_sizes]), class_count
        )
        + 1
    )
    # Smooth each row of the transition matrix towards the class priors, using a few pseudocounts per class.
    smoothed = (
        clustering.transitions + 4 * class_count * class_sizes / class_sizes.sum()
    )
    transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
    return ClassModel(
        vocabulary_df,
        train_tokens,
        int(suffix_word_counts.sum()),
        frequent,
        clustering.classes,
        transitions,
        class_sizes,
    )


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts, returning a flat token array and per-text offsets."""
    words = split_on_whitespace(texts)
    suffixes = np.zeros(len(words.ends), np.int64)
    for offset_from_end in (1, 2, 3):
        suffixes = (
            suffixes << 8
            | words.data[np.maximum(words.ends - offset_from_end, words.starts)]
        )
    tokens = words.hashes() & -SUFFIX_BUCKETS | mix64(suffixes) & SUFFIX_BUCKETS - 1
    return np.insert(tokens, words.bounds[1:], END), words.bounds + np.arange(
        len(words.bounds)
    )


def _count_tokens(batches: Batches) -> Batches:
    batch_counts = (
        np.unique(text_tokens(batch["text"])[0], return_counts=True)
        for batch in batches
    )
    for tokens, counts in sum_counts_by_key(batch_counts, MAX_BUFFERED_WORDS):
        yield pa.record_batch({"token": tokens, "count": counts})


def _most_frequent(
    vocabulary_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    top_tokens = filter_top_values(vocabulary_df, "count", limit).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    return top_tokens["token"].to_numpy(), top_tokens["count"].to_numpy()


def _count_contexts(frequent: Broadcast, shards: int, batches: Batches) -> Batches:
    sequences = (
        frequent.value.find(text_tokens(batch["text"])[0])[1] for batch in batches
    )
    bigrams = ((np.roll(units, 1), units) for units in sequences)
    return shard_bigram_counts(
        bigrams, frequent.value.clustered + SUFFIX_BUCKETS, shards
    )


def _compute_partial_scores(
    texts: pa.Array,
    frequent: FrequentWords,
    classes: np.ndarray,
    log_weights: np.ndarray,
) -> pa.StructArray:
    """Compute each text's score terms, except the counts of `unlisted` tokens, which require a vocabulary join."""
    tokens, offsets = text_tokens(texts)
    indices, units = frequent.find(tokens)
    text_ids = parent_indices(offsets)
    is_frequent = indices >= 0
    class_ids = classes[units]
    columns = {
        "n_tokens": np.diff(offsets),
        "n_known": np.bincount(text_ids[is_frequent], minlength=len(texts)),
        "log_counts": np.bincount(
            text_ids[is_frequent],
            np.log10(frequent.counts[indices[is_frequent]] + 1),
            len(texts),
        )
        * 1.0,
        "log_classes": np.bincount(
            text_ids, log_weights[np.roll(class_ids, 1), class_ids], len(texts)
        )
        * 1.0,
        "unlisted": to_list_array(
            tokens[~is_frequent], np.searchsorted(np.flatnonzero(~is_frequent), offsets)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))

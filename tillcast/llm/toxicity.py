"""Toxic passage detection using maximal-scoring segments, so surrounding clean text cannot dilute a toxic passage."""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.arrays import to_list_array, parent_indices, run_offsets
from tillcast.llm.frames import hash_sample, filter_top_values, with_struct_fields
from tillcast.llm.tasks import (
    Batches,
    map_text_batches,
    apply_text_udf,
    broadcast_with_code,
)
from tillcast.llm.words import Words, split_alphanumeric, shingle_sets
from tillcast.sources.workspace import materialize, release_materialized

# A word's prior comes from its stems (prefixes of these lengths). A trailing space marks a whole-word entry.
STEM_LENGTHS = range(3, 11)
PRIOR_COUNT = 2.0
MAX_COUNT_PER_STEM = 3.0
MIN_LOG_ODDS_CHANGE = 1.0
# Minimum score penalty per word, so that a run of clean words ends a passage.
MIN_WORD_PENALTY = 0.01
# E-value threshold: the expected number of passages scoring at least as high in a clean text of the same length.
SIGNIFICANCE = 0.5

_RESULT_SCHEMA = (
    "score double, evidence double, n_words long, "
    "passages array<struct<start: long, end: long, log_odds: double, e_value: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of word and stem log-odds, with null distribution and probability calibration parameters.

    A passage's `e_value` is `density * n * exp(-decay * s)`, the expected number of segments scoring at least s in a
    clean text of n words (Karlin and Altschul, PNAS 1990). A text's `evidence` is the sum of
    `log(significance / e_value)` over its significant passages. A logistic function maps evidence to a probability.
    """

    entries: pa.StringArray
    log_odds: pa.DoubleArray
    word_penalty: float = MIN_WORD_PENALTY
    density: float = 1.0
    decay: float = 1.0
    significance: float = SIGNIFICANCE
    intercept: float = 0.0
    slope: float = 1.0

    def findings(self, spark: SparkSession) -> Column:
        """Return a struct column of `score`, `evidence`, `n_words` and `passages`, computed from `text`."""
        broadcast_model = broadcast_with_code(spark, self)
        return apply_text_udf(
            lambda texts: _scan(texts, broadcast_model.value), _RESULT_SCHEMA
        )

    def word_log_odds(self, words: Words) -> np.ndarray:
        """Look up each word's log-odds, falling back to its longest stem in the lexicon and then to 0."""
        vocab, word_ids = words.encoded()
        stems = [
            pc.utf8_slice_codeunits(vocab, 0, length)
            for length in reversed(STEM_LENGTHS)
        ]
        matches = pc.index_in(
            pa.concat_arrays([pc.binary_join_element_wise(vocab, "", " "), *stems]),
            self.entries,
        )
        longest_match = pc.coalesce(
            *(
                matches.slice(level * len(vocab), len(vocab))
                for level in range(len(stems) + 1)
            )
        )
        return self.log_odds.take(longest_match).fill_null(0.0).to_numpy()[word_ids]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_entries: int = 1 << 18,
) -> ToxicityModel:
    """Fit a `ToxicityModel` on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labels are sampled by id hash, and near-duplicate examples are counted once. Up to
    `max_entries` words and stems with the highest support are tested for inclusion in the lexicon.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to toxic. If either
    class has no examples, the lexicon is empty and every text gets the same score.
    """
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = materialize(
        valid_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    sampled_labels = F.broadcast(hash_sample(valid_labels, ["doc_id"], max_examples))
    sample = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    sample = materialize(
        sample.withColumn("family", apply_text_udf(_smallest_shingle, "long"))
    )
    deduped_ids = materialize(
        sample.groupBy("family", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    examples = sample.join(F.broadcast(deduped_ids), "doc_id", "left_semi").select(
        "toxic", "text"
    )
    lexicon = _build_lexicon(examples, max_entries)
    model = ToxicityModel(
        pa.array(list(lexicon), pa.string()), pa.array(lexicon.values(), pa.float64())
    )
    model = _calibrate_probabilities(_fit_null_distribution(model, examples), examples)
    release_materialized(valid_labels, sample, deduped_ids)
    return model


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability of being toxic), `evidence`, `n_words` and all significant `passages`.

    Each `text` is scanned once in full, without a shuffle. A passage's `start` and `end` are code point offsets. Null
    and empty texts get no passages and the lowest score. Duplicate rows get the same score. Existing columns are
    preserved unless they share a name with an added column.
    """
    return with_struct_fields(documents, model.findings(documents.sparkSession))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    return documents.filter(model.findings(documents.sparkSession)["score"] < threshold)


def maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return (first index, last index, score) for all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    `positive_steps` holds the index of each positive score, with the cumulative sum of all scores before and after it.
    """
    # Each candidate links to the nearest earlier one with a lower starting total, which avoids rescanning the stack.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, low, high in positive_steps:
        first, prev_idx = last, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            first, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, low, high, prev_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _scan(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    words = split_alphanumeric(texts)
    scores = model.word_log_odds(words) - model.word_penalty
    positive_indices = np.flatnonzero(scores > 0)
    segments = []
    positive_bounds = np.searchsorted(positive_indices, words.bounds)
    for text_idx in np.flatnonzero(np.diff(positive_bounds)):
        start = words.bounds[text_idx]
        indices = positive_indices[
            positive_bounds[text_idx] : positive_bounds[text_idx + 1]
        ]
        cumulative = np.cumsum(scores[start : indices[-1] + 1])[indices - start]
        segments += maximal_segments(
            zip(
                indices.tolist(),
                (cumulative - scores[indices]).tolist(),
                cumulative.tolist(),
            )
        )
    first, last, segment_scores = np.array(segments).reshape(-1, 3).T

    lengths = np.diff(words.bounds)
    text_idx = np.searchsorted(words.bounds, first, "right") - 1
    log_e_values = (
        np.log(model.density * lengths[text_idx]) - model.decay * segment_scores
    )
    segment_evidence = math.log(model.significance) - log_e_values
    is_significant = segment_evidence > 0
    evidence = np.bincount(
        text_idx[is_significant], segment_evidence[is_significant], len(texts)
    ).astype(float)
    spans = words.character_spans(
        first[is_significant].astype(int), last[is_significant].astype(int)
    )
    passages = pa.StructArray.from_arrays(
        [*spans, segment_scores[is_significant], np.exp(log_e_values[is_significant])],
        ["start", "end", "log_odds", "e_value"],
    )
    passages = to_list_array(
        passages, np.searchsorted(text_idx[is_significant], np.arange(len(texts) + 1))
    )
    probabilities = _logistic(model.intercept + model.slope * evidence)
    return pa.StructArray.from_arrays(
        [probabilities, evidence, lengths, passages],
        ["score", "evidence", "n_words", "passages"],
    )


def _smallest_shingle(texts: pa.Array) -> pa.Array:
    shingles, bounds = shingle_sets(texts, 3)
    return pa.array(
        np.where(np.diff(bounds) > 0, np.append(shingles, 0)[bounds[:-1]], 0)
    )


def _count_words(batches: Batches) -> Batches:
    """Yield each word's document frequency per batch, over toxic texts and over all texts."""
    for batch in batches:
        words = split_alphanumeric(batch["text"])
        vocab, word_ids = words.encoded()
        pairs = np.sort(
            word_ids.astype(np.int64) * len(batch) + parent_indices(words.bounds)
        )
        word_idx, text_idx = np.divmod(pairs[run_offsets(pairs)[:-1]], len(batch))
        toxic_counts = np.bincount(
            word_idx[batch["toxic"].to_numpy()[text_idx] == 1], minlength=len(vocab)
        )
        yield pa.record_batch(
            {
                "word": vocab,
                "toxic": toxic_counts,
                "texts": np.bincount(word_idx, minlength=len(vocab)),
            }
        )


def _build_lexicon(examples: DataFrame, max_entries: int) -> dict[str, float]:
    word_counts = map_text_batches(
        examples, _count_words, "word string, toxic long, texts long"
    ).groupBy("word")
    word_counts = materialize(
        word_counts.agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    )
    n_toxic, n_total = word_counts.agg(F.sum("toxic"), F.sum("texts")).first()
    if not n_toxic or n_toxic == n_total:
        return {}
    # Stems are the fallback for unseen words, so cap each word's weight to keep one frequent word from dominating.
    weight = F.least(F.lit(1.0), MAX_COUNT_PER_STEM / F.col("texts"))
    stems = F.array(
        *(
            F.when(F.length("word") >= length, F.substring("word", 1, length))
            for length in STEM_LENGTHS
        )
    )
    stems = (
        word_counts.select(
            F.explode(F.array_compact(stems)).alias("entry"), "toxic", "texts"
        )
        .groupBy("entry")
        .agg(
            F.sum(weight * F.col("toxic")).alias("toxic"),
            F.sum(weight * F.col("texts")).alias("texts"),
        )
    )
    entries = stems.union(
        word_counts.select(F.concat("word", F.lit(" ")), "toxic", "texts")
    )
    # Weight occurrences by inverse class frequency, so that clean words do not crowd out toxic ones.
    support = F.col("toxic") * n_total / n_toxic + (
        F.col("texts") - F.col("toxic")
    ) * n_total / (n_total - n_toxic)
    entries = materialize(
        entries.filter(F.col("texts") > MAX_COUNT_PER_STEM).withColumn(
            "attested", F.floor(support)
        )
    )
    candidates = filter_top_values(entries, "attested", max_entries)
    n_tests = candidates.count()
    # Entries with different prefixes share no stem, so groups are tested independently and only the lexicon is collected.
    lexicon_df = candidates.groupBy(
        F.substring("entry", 1, STEM_LENGTHS[0])
    ).applyInArrow(
        lambda counts: _log_odds(counts, n_toxic / n_total, n_tests),
        "entry string, log_odds double",
    )
    lexicon = dict(sorted(lexicon_df.collect()))
    release_materialized(word_counts, entries)
    return lexicon


def _log_odds(counts: pa.Table, base_rate: float, n_tests: int) -> pa.Table:
    """Estimate log-odds under a Dirichlet prior centred on the longest known stem, or on `base_rate` if there is none.

    Entries are sorted so that stems precede their words. An entry is kept only if it differs from its prior in a
    likelihood-ratio test, corrected for `n_tests` comparisons. Dropped entries fall back to that prior when scoring.
    """

    def logit(rate: float) -> float:
        return math.log(rate / (1 - rate))

    rates: dict[str, float] = {}
    for entry, n_toxic, count in zip(
        *counts.select(["entry", "toxic", "texts"])
        .sort_by("entry")
        .to_pydict()
        .values()
    ):
        prior = next(
            (
                rates[entry[:length]]
                for length in reversed(STEM_LENGTHS)
                if entry[:length] in rates
            ),
            base_rate,
        )
        rate = min(
            max((n_toxic + PRIOR_COUNT * prior) / (count + PRIOR_COUNT), 1e-6), 1 - 1e-6
        )
        if (
            abs(logit(rate) - logit(prior)) >= MIN_LOG_ODDS_CHANGE
            and max(rate, prior) > base_rate
        ):
            outcomes = ((n_toxic, prior), (count - n_toxic, 1 - prior))
            if sum(
                observed * math.log(observed / count / p)
                for observed, p in outcomes
                if observed > 0
            ) > math.log(n_tests):
                rates[entry] = rate
    log_odds = [max(logit(rate) - logit(base_rate), 0.0) for rate in rates.values()]
    return pa.table(
        {
            "entry": pa.array(list(rates), pa.string()),
            "log_odds": pa.array(log_odds, pa.float64()),
        }
    )


def _fit_null_distribution(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the extreme-value distribution to clean texts: `decay` from word scores, `density` from the median segment."""
    clean_examples = examples.filter("toxic = 0")
    broadcast_model = broadcast_with_code(examples.sparkSession, model)

    def count_words_by_log_odds(batches: Batches) -> Batches:
        for batch in batches:
            log_odds, counts = np.unique(
                broadcast_model.value.word_log_odds(split_alphanumeric(batch["text"])),
                return_counts=True,
            )
            yield pa.record_batch({"level": log_odds, "words": counts})

    histogram = (
        map_text_batches(
            clean_examples, count_words_by_log_odds, "level double, words long"
        )
        .groupBy("level")
        .sum("words")
        .collect()
    )
    # Add a pseudocount for the highest-scoring word, so its probability is nonzero even if no clean text contains it.
    penalty, decay = solve_penalty_and_decay(
        *np.array([(pc.max(model.log_odds).as_py() or 1.0, 1), *sorted(histogram)]).T
    )
    model = replace(model, word_penalty=penalty, decay=decay)
    # With plain `inline`, Spark would filter out empty arrays first, repeating the scan in a second Python worker.
    segments = with_toxicity(clean_examples, replace(model, significance=1e300)).select(
        F.inline_outer("passages")
    )
    count, median = segments.agg(
        F.count("log_odds"), F.median(F.round("log_odds", 1))
    ).first()
    total_words = sum(n_words for _, n_words in histogram)
    return replace(
        model,
        density=(count / 2 + 1) * math.exp(decay * (median or 0.0)) / (total_words + 1),
    )


def solve_penalty_and_decay(
    log_odds: np.ndarray, word_counts: np.ndarray
) -> tuple[float, float]:
    """Return a penalty that makes the mean word score negative, and the positive root of E[exp(decay * score)] = 1."""
    penalty = max(
        MIN_WORD_PENALTY, 2 * float(np.average(log_odds, weights=word_counts))
    )
    low, high = 0.0, 16.0
    while high - low > 1e-6:
        mid = (low + high) / 2
        is_past_root = (
            np.average(np.exp(mid * (log_odds - penalty)), weights=word_counts) > 1
        )
        low, high = (low, mid) if is_past_root else (mid, high)
    return penalty, high


def _calibrate_probabilities(
    model: ToxicityModel, examples: DataFrame
) -> ToxicityModel:
    """Fit a logistic regression to a histogram of the examples' evidence, using Newton's method with a weak prior."""
    evidence_bin = F.expm1(F.round(F.log1p("evidence"), 2)).alias("level")
    histogram = (
        with_toxicity(examples, model)
        .groupBy(evidence_bin)
        .agg(F.sum("toxic"), F.count("*"))
        .collect()
    )
    bins, toxic_counts, text_counts = (
        np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    inputs = np.column_stack([np.ones(len(bins)), bins])
    prior, precision = np.array([-3.0, 1.0]), 0.25

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return (
            text_counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + precision * np.sum((coefs - prior) ** 2) / 2
        )

    coefs, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-7:
        fitted = _logistic(inputs @ coefs)
        hessian = inputs.T * (
            text_counts * fitted * (1 - fitted)
        ) @ inputs + precision * np.eye(2)
        step = np.linalg.solve(
            hessian,
            inputs.T @ (toxic_counts - text_counts * fitted)
            - precision * (coefs - prior),
        )
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs = coefs + step
    return replace(model, intercept=float(coefs[0]), slope=max(float(coefs[1]), 0.0))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, edge_case_rows, spaced, with_conflicting_columns
from tillcast.llm.class_model import fit_class_model, text_tokens
from tillcast.llm.word_classes import Clustering, class_transitions, run_exchange_sweep

# Synthetic vocabulary. Generated sentences cycle through these categories in order.
WORD_CATEGORIES = [
    [f"{category}{index}" for index in range(8)]
    for category in ("noun", "verb", "place")
]


def make_sentences(keys: range) -> list[tuple]:
    def generate_text(rng: random.Random) -> str:
        words = [
            rng.choice(category)
            for _ in range(rng.randint(3, 12))
            for category in WORD_CATEGORIES
        ]
        return " ".join(
            f"Rare{rng.randrange(900)}ing" if "verb" in w and rng.random() < 0.2 else w
            for w in words
        )

    return [(doc_id, generate_text(random.Random(doc_id))) for doc_id in keys]


def tokens(text: str | None) -> list:
    return [*spaced(text), None]


TRAINING_ROWS = [
    *make_sentences(range(300)),
    *edge_case_rows()[:7],
    *edge_case_rows()[-3:],
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(
        with_conflicting_columns(documents(spark, TRAINING_ROWS)),
        class_count=6,
        clustered_words=30,
        listed_words=40,
    )


def test_exchange_sweep_assigns_word_to_best_class():
    rng = np.random.default_rng(0)
    bigrams = rng.poisson(rng.exponential(3, (12, 12)))
    classes = rng.integers(0, 4, 12)
    counts = np.stack([bigrams, bigrams.T], axis=1).ravel()
    keys = np.flatnonzero(counts)

    def build_clustering(assignments: np.ndarray) -> Clustering:
        return Clustering(
            assignments, class_transitions(keys, counts[keys], assignments, 4)
        )

    for word_id in range(12):
        word_keys = keys[keys // 24 == word_id]
        candidates = [
            build_clustering(np.where(np.arange(12) == word_id, target, classes))
            for target in range(4)
        ]
        actual = run_exchange_sweep(
            word_keys, counts[word_keys], build_clustering(classes)
        )
        expected = max(candidates, key=lambda c: c.information)
        assert (actual.classes == expected.classes).all() and (
            actual.transitions == expected.transitions
        ).all()


def word_classes(model, text: str | None) -> np.ndarray:
    return model.classes[
        model.frequent.find(text_tokens(pa.array([text], pa.string()))[0])[1]
    ]


def test_word_categories_map_to_disjoint_classes(model):
    nouns, verbs, places = (
        set(word_classes(model, " ".join(category))[:-1])
        for category in WORD_CATEGORIES
    )
    assert not (nouns & verbs or nouns & places or verbs & places)
    assert word_classes(model, "unheard-of-ing")[0] not in nouns | places


def test_scores_match_brute_force_for_fitted_classes(spark, model):
    rows = [*make_sentences(range(290, 320)), *edge_case_rows()]
    class_by_token = {
        w: c
        for _, text in TRAINING_ROWS + rows
        for w, c in zip(tokens(text), word_classes(model, text))
    }
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    class_totals = np.ones(6)
    transition_counts = np.zeros((6, 6))
    for token, count in counts.items():
        class_totals[class_by_token[token]] += count + 1
    for first, second in (
        pair for _, text in TRAINING_ROWS for pair in pairwise([None, *tokens(text)])
    ):
        transition_counts[class_by_token[first], class_by_token[second]] += 1
    transition_counts += 24 * class_totals / class_totals.sum()
    transition_weights = (
        transition_counts / transition_counts.sum(axis=1, keepdims=True) / class_totals
    )

    scored_rows = model.score(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for row in scored_rows:
        doc_tokens = tokens(dict(rows)[row.doc_id])
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        score = sum(
            math.log10(
                transition_weights[class_by_token[a], class_by_token[b]]
                * (counts[b] + 1)
            )
            for a, b in pairwise([None, *doc_tokens])
        )
        expected = (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            base_score,
            score,
            10 ** (-score / len(doc_tokens)),
        )
        assert row[1:] == pytest.approx(expected)


def test_held_out_texts_score_above_unigram_baseline_and_reversed_texts(spark, model):
    texts = make_sentences(range(500, 550))
    reversed_texts = [(-doc_id, " ".join(text.split()[::-1])) for doc_id, text in texts]
    scores_by_id = {
        row.doc_id: row
        for row in model.score(documents(spark, texts + reversed_texts)).collect()
    }
    assert all(
        scores_by_id[doc_id].score
        > scores_by_id[doc_id].base_score
        > scores_by_id[-doc_id].score
        for doc_id, _ in texts
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    empty_model = fit_class_model(documents(spark, []))
    assert empty_model.score(documents(spark, [])).collect() == []
    (row,) = empty_model.score(documents(spark, [(1, "two words")])).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0

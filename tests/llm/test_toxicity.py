import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import frame, sorted_tuples
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tillcast.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    with_toxicity,
)

# Synthetic insults: two standalone words and several inflections of one stem.
INSULTS = [
    "grolp",
    "snarv",
    *(f"zorbl{suffix}" for suffix in "a e i o u an en in on un".split()),
]


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Reference implementation: take the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [
        (i, j)
        for i in range(len(scores))
        for j in range(i + 1, len(scores) + 1)
        if sum(scores[i:j]) > 0
    ]
    if not spans:
        return []
    i, j = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    best_segment = (offset + i, offset + j - 1, sum(scores[i:j]))
    return [
        *brute_force_segments(scores[:i], offset),
        best_segment,
        *brute_force_segments(scores[j:], offset + j),
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert maximal_segments(positive_steps) == brute_force_segments(scores)


def labelled_texts(keys: range) -> list[tuple]:
    rows = []
    for doc_id in keys:
        rng = random.Random(doc_id)
        words = random_words(rng, rng.randint(5, 200))
        for _ in range(rng.randint(2, 5) if doc_id % 5 == 0 else doc_id % 50 == 1):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    return rows


def labels(spark, rows: list[tuple]):
    return frame(spark, rows, doc_id="bigint", toxic="int")


@pytest.fixture(scope="module")
def model(spark):
    duplicate_rows = [
        (doc_id, "a harmless rarity beside grolp and snarv")
        for doc_id in range(2000, 2300, 5)
    ]
    label_rows = [
        (doc_id, int(doc_id % 5 == 0))
        for doc_id in [*range(600), *dict(duplicate_rows)]
    ]
    edge_case_labels = [
        (1000, 0),
        (1001, None),
        (1008, 0),
        (1100, 0),
        (1100, 0),
        (None, 1),
        (9999, 1),
        (0, 0),
    ]
    train_df = with_conflicting_columns(
        documents(
            spark, [*labelled_texts(range(600)), *duplicate_rows, *edge_case_rows()]
        )
    )
    return fit_toxicity(train_df, labels(spark, label_rows + edge_case_labels))


def test_classifies_held_out_texts(spark, model):
    scored_rows = with_toxicity(
        documents(spark, labelled_texts(range(3000, 3500))), model
    ).collect()
    assert (
        sum((row.score >= 0.3) == (row.doc_id % 5 == 0) for row in scored_rows) >= 490
    )
    assert all(
        row.score < 0.05
        for row in scored_rows
        if row.doc_id % 5 and row.doc_id % 50 != 1
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    filler = " é " + " ".join(random_words(random.Random(1), 10_000)) + " "
    passages = ["GROLP, snarv and grolp snarv", "zorblix zorblum snarv grolp"]
    (row,) = with_toxicity(
        documents(spark, [(1, filler + filler.join(passages) + "!")]), model
    ).collect()
    assert [
        row.text[passage.start : passage.end] for passage in row.passages
    ] == passages
    assert row.score > 0.9 and all(passage.e_value < 0.5 for passage in row.passages)


def test_edge_case_rows_are_non_toxic_and_duplicates_do_not_bias_word_scores(
    spark, model
):
    input_df = with_conflicting_columns(
        documents(
            spark,
            [
                *edge_case_rows(),
                (1, "harmless rarity beside " * 3),
                (2, "grolp snarv grolp"),
            ],
        )
    )
    scored_df = with_toxicity(input_df, model)
    assert scored_df.columns == [*input_df.columns, "n_words"]
    assert len({row.score for row in scored_df.collect()}) == 2
    assert sorted_tuples(drop_toxic(input_df, model, 0.3)) == sorted_tuples(
        input_df.filter("NOT doc_id <=> 2")
    )


def test_model_trained_on_empty_input_drops_no_rows(spark):
    empty_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert with_toxicity(documents(spark, []), empty_model).collect() == []
    assert drop_toxic(
        documents(spark, edge_case_rows()), empty_model, 0.3
    ).count() == len(edge_case_rows())

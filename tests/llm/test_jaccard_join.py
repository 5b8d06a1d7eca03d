import random
from functools import partial

import pytest

from tests.builders import run_in_parallel, sorted_tuples
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    spaced,
    with_conflicting_columns,
)
from tillcast.llm.jaccard_join import drop_near_duplicates, jaccard_components

# (shingle width, similarity threshold, group capacity). The smaller capacity splits each cluster across many groups.
SETTINGS = [(4, 85, 1 << 18), (2, 60, 2000)]


def corpus() -> list[tuple]:
    rng = random.Random(5)
    texts = [random_words(rng, rng.randint(1, 80)) for _ in range(60)]
    base_text = random_words(rng, 120)
    boilerplate = random_words(rng, 60)
    long_text = random_words(rng, 20_000)
    for noise_level in range(90):
        texts.append(
            [
                f"edit{rng.randrange(3)}" if rng.random() < noise_level / 1500 else word
                for word in base_text
            ]
        )
    texts += [boilerplate + random_words(rng, length) for length in range(0, 50, 2)]
    window_source = random_words(rng, 200)
    texts += [window_source[start : start + 100] for start in range(0, 100, 6)]
    texts += [long_text, long_text[900:], *[texts[0]] * 30]
    # Sets of 20, 17 and 16 four-word shingles: the first two have a Jaccard similarity of exactly 85%.
    texts += [[f"w{index}" for index in range(length)] for length in (23, 20, 19)]
    return [
        *zip(rng.sample(range(-50, 900), len(texts)), map(" ".join, texts)),
        *edge_case_rows(),
    ]


def brute_force_components(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    doc_ids, words = zip(
        *((doc_id, spaced(text)) for doc_id, text in rows if doc_id is not None)
    )
    shingles = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in words
    ]

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 100 * (overlap := len(a & b)) >= percent * (
            len(a) + len(b) - overlap
        )

    adjacency = [
        [j for j, b in enumerate(shingles) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingles)
    ]
    roots, prev_roots = list(doc_ids), None
    while roots != prev_roots:
        roots, prev_roots = [
            min(roots[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ], roots
    return sorted(zip(doc_ids, map(len, shingles), roots, map(len, adjacency)))


@pytest.fixture(scope="module")
def results(spark):
    df = with_conflicting_columns(documents(spark, corpus()))
    join_jobs = {
        config: partial(
            lambda *options: sorted_tuples(jaccard_components(df, *options)), *config
        )
        for config in SETTINGS
    }
    dedup_jobs = {
        "empty": lambda: drop_near_duplicates(documents(spark, [])).collect(),
        "kept": lambda: drop_near_duplicates(
            df.select("text", "*").toDF("first", *df.columns)
        ).toArrow(),
    }
    return run_in_parallel(join_jobs | dedup_jobs)


@pytest.mark.parametrize("options", SETTINGS)
def test_components_and_degrees_match_brute_force(results, options):
    assert results[options].result() == brute_force_components(corpus(), *options[:2])


def test_keeps_one_document_per_component(spark, results):
    deduplicated = results["kept"].result()
    expected = {root for _, _, root, _ in brute_force_components(corpus(), 5, 80)}
    assert sorted(deduplicated["doc_id"].drop_null().to_pylist()) == sorted(expected)
    assert deduplicated["doc_id"].null_count == 1
    assert deduplicated.column_names == [
        "first",
        *with_conflicting_columns(documents(spark, [])).columns,
    ]


def test_empty_input_returns_no_rows(results):
    assert results["empty"].result() == []

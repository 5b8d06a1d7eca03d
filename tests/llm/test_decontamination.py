import random
import re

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
from tillcast.llm.decontamination import (
    find_closest_passage,
    decontaminate,
    with_benchmark_matches,
)


def edit_distances_by_end(pattern: list, text: list) -> list[int]:
    """Return the minimum edit distance at each end position, allowing the match to start anywhere in `text`."""
    row = [0] * (len(text) + 1)
    for prefix_length, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [prefix_length]
        for index, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[index] + (pattern_token != text_token),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def normalised_words(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, window):
    distances = edit_distances_by_end(pattern, window)
    assert find_closest_passage(pattern, window) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_matches_equal_brute_force_for_single_and_multiple_blocks(spark):
    rng = random.Random(8)
    items = [random_words(rng, length, "abc") for length in (5, 9, 10, 24, 70)]
    rows = []
    for doc_id in range(120):
        passage = list(items[doc_id % 5])
        for _ in range(rng.randrange(len(passage) // 3 + 2)):
            index = rng.randrange(len(passage))
            passage[index : index + rng.randint(0, 1)] = random_words(
                rng, rng.randint(0, 1)
            )
        words = [
            *random_words(rng, doc_id % 7, "abcé"),
            ",\n".join(passage).upper(),
            *random_words(rng, doc_id % 11, "abc"),
        ]
        rows.append((doc_id, " ".join(words)))
    benchmark_df = frame(
        spark, enumerate(map(" ".join, items)), item_id="bigint", text="string"
    )
    distances = {
        (doc_id, n): min(edit_distances_by_end(items[n], normalised_words(text)))
        for doc_id, text in rows
        for n in range(5)
    }
    expected = {
        pair: distance
        for pair, distance in distances.items()
        if distance <= len(items[pair[1]]) // 5
    }
    assert 60 < len(expected) < 120

    for block_bytes in (1 << 20, 250):
        result_rows = with_benchmark_matches(
            documents(spark, rows), benchmark_df, block_bytes=block_bytes
        ).collect()
        matches = [(row, match) for row in result_rows for match in row.matches]
        assert {
            (row.doc_id, match.item_id): match.distance for row, match in matches
        } == expected
        for row, match in matches:
            assert (
                edit_distances_by_end(
                    items[match.item_id],
                    normalised_words(row.text[match.start : match.end]),
                )[-1]
                == match.distance
            )


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_handles_edge_case_documents_and_benchmark_items(spark, block_bytes):
    question = "which of these five planets is the largest"
    items = [
        (1, question),
        (1, question),
        (None, "a row that has no id"),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    benchmark_df = frame(spark, items, item_id="bigint", text="string")
    split_rows = [(1, "which of these five"), (2, "planets is the largest")]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*split_rows, (3, "filler " * 50_000 + question), *edge_case_rows()]
        )
    ).coalesce(1)
    result_df = with_benchmark_matches(docs_df, benchmark_df, block_bytes=block_bytes)
    assert (
        result_df.columns == docs_df.columns
        and result_df.filter("size(matches) = 0").count() == len(edge_case_rows()) + 1
    )
    matched_df = result_df.filter("size(matches) > 0")
    assert sorted_tuples(matched_df, "doc_id", "matches") == [
        (None, [(None, 0, 0, 20)]),
        (3, [(1, 0, 350_000, 350_042)]),
    ]
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sorted_tuples(
        clean_df, "matches"
    ) == [("mine",)] * (len(edge_case_rows()) + 1)
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert decontaminate(documents(spark, []), benchmark_df).collect() == []


def test_multi_block_benchmark_materializes_matches_without_text(spark):
    rng = random.Random(9)
    items = [" ".join(random_words(rng, 20)) for _ in range(4)]
    docs_df = documents(
        spark, enumerate([" ".join(items)] * 20 + ["nothing to be found here"] * 20)
    )
    benchmark_df = frame(spark, enumerate(items), item_id="bigint", text="string")
    result_df = with_benchmark_matches(docs_df, benchmark_df, block_bytes=100)
    assert (
        sorted_tuples(result_df, "matches.item_id")
        == [([],)] * 20 + [([0, 1, 2, 3],)] * 20
    )
    materialized_df = spark.read.parquet(*result_df.inputFiles())
    assert materialized_df.count() == 1 and "text" not in materialized_df.columns

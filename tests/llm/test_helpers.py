import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import frame, sorted_tuples
from tests.llm.corpus import spaced
from tillcast.llm import frames
from tillcast.llm.arrays import slice_by_bytes, sum_counts_by_key
from tillcast.llm.components import connected_components
from tillcast.llm.words import split_alphanumeric, shingle_sets, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("aAbé \n\x00 ", max_size=40) | st.text(max_size=30), max_size=6
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_on_whitespace(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in spaced(text)]
    vocabulary, indices = words.encoded()
    assert vocabulary.take(indices).to_pylist() == expected
    assert np.diff(words.bounds).tolist() == [len(spaced(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 4))
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    actual = [hashes[start:end] for start, end in zip(offsets, offsets[1:])]
    expected = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in map(spaced, texts)
    ]
    assert [len(a) for a in actual] == [len(a) for a in expected]
    assert [len(set(a) & set(b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_alphanumeric_tokens_map_to_source_character_spans():
    texts = ["Ünï—“CODE”, it's 42!", "日本、語 İ"]
    words = split_alphanumeric(pa.array(texts))
    word_indices = np.arange(words.bounds[-1])
    expected_spans = [
        match.span() for text in texts for match in re.finditer(r"\w+", text)
    ]
    assert (
        list(zip(*words.character_spans(word_indices, word_indices))) == expected_spans
    )
    assert words.encoded()[0].to_pylist()[:2] == ["ünï", "code"]


def test_slices_cover_all_texts_once():
    texts = pa.array(["x" * length for length in (0, 5, 500, 1, 1, 99, 0)] + [None])
    assert [
        text for chunk in slice_by_bytes(texts, 100) for text in texts[chunk]
    ] == list(texts)
    assert len(slice_by_bytes(texts, 100)) > 1


def test_summed_counts_are_independent_of_flush_threshold():
    batches = [
        (keys, np.ones(len(keys), int))
        for keys in np.random.default_rng(1).integers(0, 90, (30, 20))
    ]
    for max_keys in (10, 50, np.inf):
        totals = Counter()
        for keys, counts in sum_counts_by_key(batches, max_keys):
            totals.update(dict(zip(keys.tolist(), counts.tolist())))
        assert totals == Counter(np.concatenate([keys for keys, _ in batches]).tolist())


def test_running_totals_match_global_cumulative_sum(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, "", "hot", "hot", "é", "z"]), number, rng.randint(0, 9))
        for number in range(700)
    ]
    df = frame(spark, rows, name="string", number="bigint", key_range="bigint")
    result_df, total = frames.with_running_total(
        df, ["name", "number"], F.col("key_range"), "before"
    )
    actual = sorted_tuples(result_df)
    assert [row[3] for row in actual] + [total] == [
        0,
        *np.cumsum([row[2] for row in actual]),
    ]


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    plans = [
        frames.materialize_lookup(spark.range(size))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
        for size in (10, 11)
    ]
    assert ["broadcast" in plan for plan in plans] == [True, False]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(-5, 15), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
        (100, 200),
    ]
    roots = dict(
        connected_components(
            frame(spark, edges, one="bigint", other="bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(-4, 15), -5) | dict.fromkeys(
        [*range(101, 140), 200], 100
    )

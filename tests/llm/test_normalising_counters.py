"""Check token counts for end-of-word BPE and SentencePiece against their reference libraries, using synthetic text."""

import os
import pickle

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tillcast.llm.token_counts import load_counter, with_token_counts

FRAGMENTS = [
    *" \n\t\x00\xa0▁'.1éİ日😀",
    "  ",
    "ll",
    "The",
    "</w>",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model"])
def tokenizer_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    """Return the counter after a pickle round trip, as an executor would receive it."""
    return pickle.loads(pickle.dumps(load_counter(tokenizer_file)))


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    if tokenizer_file.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_file)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        max_size=5,
    )
)
def test_token_counts_match_reference_library(counter, library_count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


def test_merges_only_unverified_pre_tokens_once_each(counter, monkeypatch):
    merge_calls = []
    monkeypatch.setattr(
        counter, "merged_length", lambda pre_token: merge_calls.append(pre_token) or 3
    )
    assert counter.count(pa.array(["the qzxjv and the qzxjv"])).tolist() == [9]
    assert [pre_token.lstrip("▁") for pre_token in merge_calls] == ["qzxjv"]


def test_token_counts_for_edge_case_rows(spark, tokenizer_file, library_count):
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, edge_case_rows())).coalesce(1),
        tokenizer_file,
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        library_count(text) for _, text in edge_case_rows()
    ]


@pytest.mark.parametrize(
    "dropout, splitter",
    [
        (0.1, pre_tokenizers.Whitespace()),
        (None, None),
        (None, pre_tokenizers.Metaspace(prepend_scheme="first")),
    ],
)
def test_rejects_tokenizers_that_cannot_encode_words_independently(
    tmp_path, dropout, splitter
):
    tokenizer = Tokenizer(models.BPE({"a": 0}, [], dropout=dropout))
    tokenizer.pre_tokenizer = splitter
    tokenizer.save(str(tmp_path / "tiny.json"))
    with pytest.raises(ValueError, match="the tokenizer must"):
        load_counter(str(tmp_path / "tiny.json"))

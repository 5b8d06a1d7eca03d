"""Byte-level BPE tokenization, with a fast path for pre-tokens known to encode as a single token."""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from tillcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
    utf8_bytes,
)
from tillcast.llm.normalising_counters import (
    SentencePieceCounter,
    FastPathCounter,
    NormalisingCounter,
    special_token_pattern,
)
from tillcast.llm.tasks import apply_text_udf, broadcast_with_code

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Chunks are deduplicated within a slice before encoding, so slices are larger here than elsewhere.
SLICE_BYTES = 4 << 20
CACHE_BYTES = 8 << 20

# Matches a chunk that is one short pre-token in every Unicode version: Latin, Greek, Cyrillic, Han or Hangul letters.
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я一-龥가-힣]{1,40}$"
_NO_MERGE = np.iinfo(np.int32).max


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_SPACE = _byte_set(string.whitespace.encode())
_IS_LETTER = _byte_set(string.ascii_letters.encode())
_IS_PUNCTUATION = _byte_set(string.punctuation.encode())
# Possible UTF-8 leading bytes of Unicode whitespace characters.
_MAY_START_SPACE = _byte_set(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256))


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file, in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def find_single_token_entries(tokenizer: Tokenizer) -> dict[str, int]:
    """Return the vocabulary entries that encode as a single token, verified by tokenizing each one.

    Vocabulary membership is not enough: a higher-priority merge may block the merges that would produce an entry.
    """
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return {
        entry: token_id
        for entry, token_id in vocabulary.items()
        if [token.id for token in tokenizer.model.tokenize(entry)] == [token_id]
    }


class BpeMerger:
    """Applies BPE merges to a batch of short pre-tokens: lowest rank first, with ties going to the leftmost pair."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.byte_ids = np.full(256, -1, np.int32)
        for entry in filter(lambda entry: len(entry) == 1, vocabulary):
            self.byte_ids[_entry_bytes(entry)[0]] = vocabulary[entry]
        self.pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self.products = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def merge(self, pre_tokens: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pre-token indices grouped by final token count, with their token ids as one column per pre-token.

        Each merge shortens a pre-token by one, so iterating over descending lengths visits it at every intermediate length.
        """
        data, offsets = utf8_bytes(pre_tokens)
        lengths = np.diff(offsets)
        max_length = lengths.max(initial=1)
        indices = np.zeros(0, int)
        ids = np.zeros((max_length, 0), np.int32)
        ranks = np.zeros((max_length - 1, 0), np.int32)
        for length in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            rows = np.arange(length)[:, None]
            new_ids = self.byte_ids[data[offsets[new_indices] + rows]]
            indices = np.append(indices, new_indices)
            ids = np.hstack([ids, new_ids])
            ranks = np.hstack([ranks, self._ranks(new_ids[:-1], new_ids[1:])])
            min_ranks = ranks.min(axis=0, initial=_NO_MERGE)
            can_merge = min_ranks < _NO_MERGE
            yield indices[~can_merge], ids[:, ~can_merge]
            if length == 1:
                return
            indices = indices[can_merge]
            ids = ids.compress(can_merge, axis=1)
            ranks = ranks.compress(can_merge, axis=1)
            merge_pos = ranks.argmin(axis=0)
            columns = np.arange(len(indices))
            ids = np.where(rows[:-1] < merge_pos, ids[:-1], ids[1:])
            ranks = np.where(rows[:-2] < merge_pos, ranks[:-1], ranks[1:])
            ids[merge_pos, columns] = self.products[min_ranks[can_merge]]
            for pair_pos in (
                (np.maximum(merge_pos - 1, 0), np.minimum(merge_pos, length - 3))
                if length > 2
                else ()
            ):
                ranks[pair_pos, columns] = self._ranks(
                    ids[pair_pos, columns], ids[pair_pos + 1, columns]
                )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self.pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return (pair_indices & _NO_MERGE).astype(np.int32).reshape(left.shape)


class BpeEncoder:
    """Produces the same ids as the `tokenizers` library for a byte-level BPE file, without adding special tokens.

    Texts are first split into chunks at guaranteed pre-token boundaries. Most chunks are plain words and are
    vectorised; the library pre-tokenizes the rest. Pre-tokens in `find_single_token_entries` are looked up
    directly, and only the others are merged. The first chunks seen, which include the frequent ones, are cached.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(str(tokenizer_file))
        config = json.loads(self.tokenizer.to_str())
        if not _is_plain_byte_level(config):
            raise ValueError(
                "the tokenizer must be a byte-level BPE without normaliser, prefix space or dropout"
            )
        self.whole = find_single_token_entries(self.tokenizer)
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._around_special = special_token_pattern(self.special)
        self._whole_bytes = pa.array(map(_entry_bytes, self.whole), pa.large_binary())
        self._whole_ids = pa.array(self.whole.values())
        self._merger = BpeMerger(config["model"]["vocab"], config["model"]["merges"])
        self._memo = (
            pa.array([], pa.large_string()),
            np.zeros(0, np.int32),
            np.zeros(0, int),
            np.zeros(0, int),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        _, _, lengths, offsets = self._encode_chunks(texts)
        return np.diff(lengths_to_offsets(lengths)[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        ids, starts, lengths, offsets = self._encode_chunks(texts)
        return ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)[offsets]

    def _encode_chunks(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Encode every chunk of the texts, returning the same arrays as `_encode_distinct` plus per-text chunk offsets."""
        chunks, offsets = _split_into_chunks(texts, self.special)
        cached_chunks, ids, starts, lengths = self._memo
        encoded = pa.concat_arrays([cached_chunks, chunks]).dictionary_encode()
        new_ids, new_starts, new_lengths = self._encode_distinct(
            encoded.dictionary[len(cached_chunks) :]
        )
        starts = np.append(starts, new_starts + len(ids))
        lengths = np.append(lengths, new_lengths)
        ids = np.append(ids, new_ids)
        indices = encoded.indices.to_numpy()[len(cached_chunks) :]
        if encoded.dictionary.nbytes <= CACHE_BYTES:
            self._memo = encoded.dictionary, ids, starts, lengths
        return ids, starts.take(indices), lengths.take(indices), offsets

    def _encode_distinct(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and each chunk's start offset and length within it."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        entry_indices = pc.index_in(chunks.cast(pa.large_binary()), self._whole_bytes)
        single_ids = self._whole_ids.take(entry_indices).fill_null(-1).to_numpy()
        single_indices, merge_indices, fallback_indices = map(
            np.flatnonzero,
            (is_plain & (single_ids >= 0), is_plain & (single_ids < 0), ~is_plain),
        )

        fallback_ids = [
            self._encode_chunk(chunk)
            for chunk in chunks.take(fallback_indices).to_pylist()
        ]
        parts = [
            (
                single_indices,
                single_ids[single_indices],
                np.ones(len(single_indices), int),
            ),
            (
                fallback_indices,
                np.fromiter(chain.from_iterable(fallback_ids), int),
                np.fromiter(map(len, fallback_ids), int),
            ),
        ]
        for indices, ids in self._merger.merge(chunks.take(merge_indices)):
            parts.append(
                (merge_indices[indices], ids.T.ravel(), np.full(len(indices), len(ids)))
            )
        indices, ids, counts = map(np.concatenate, zip(*parts))
        starts, lengths = np.empty((2, len(chunks)), int)
        starts[indices], lengths[indices] = lengths_to_offsets(counts)[:-1], counts
        return ids.astype(np.int32), starts, lengths

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        ids = []
        for part in self._around_special.split(chunk):
            if part in self.special:
                ids.append(self.special[part])
                continue
            for pre_token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                if pre_token in self.whole:
                    ids.append(self.whole[pre_token])
                else:
                    ids += [
                        token.id for token in self.tokenizer.model.tokenize(pre_token)
                    ]
        return tuple(ids)


def load_counter(tokenizer_file: str) -> BpeEncoder | FastPathCounter:
    """Load the counter for a SentencePiece `.model` or `tokenizers` `.json` file, verifying its single-token entries."""
    if str(tokenizer_file).endswith(".model"):
        return SentencePieceCounter(tokenizer_file)
    is_byte_level = _is_plain_byte_level(
        json.loads(Tokenizer.from_file(str(tokenizer_file)).to_str())
    )
    return (
        BpeEncoder(tokenizer_file)
        if is_byte_level
        else NormalisingCounter(tokenizer_file)
    )


def token_count(counter: Broadcast) -> Column:
    """Return the number of tokens in `text`, using a broadcast counter."""
    return apply_text_udf(
        lambda texts: pa.array(counter.value.count(texts)), "long", SLICE_BYTES
    )


def with_token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text`, without a shuffle. Executors do not need the tokenizer file.

    No special tokens, truncation or padding are applied. A special token inside a text counts as one token for a
    `.json` file and as regular text for a `.model` file, matching each library. Null and empty texts have 0 tokens.
    Every row is counted, including duplicates. Other columns are preserved; an existing `n_tokens` is overwritten.
    """
    return documents.withColumn(
        "n_tokens",
        token_count(
            broadcast_with_code(documents.sparkSession, load_counter(tokenizer_file))
        ),
    )


def _split_into_chunks(
    texts: pa.Array, special_tokens: Iterable[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at context-independent pre-token boundaries, returning the chunks and per-text chunk offsets."""
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] <= 0x20)
    last_spaces = spaces[_IS_SPACE[data[spaces]] & ~_MAY_START_SPACE[data[spaces + 1]]]
    raw_bytes = data.tobytes()
    punct_positions = (
        np.flatnonzero(np.frombuffer(raw_bytes.translate(_IS_PUNCTUATION), bool)[1:])
        + 1
    )
    # The last whitespace character before other text starts a pre-token; only a plain space attaches to that text.
    is_boundary[last_spaces] = is_boundary[
        last_spaces[data[last_spaces] != 0x20] + 1
    ] = True
    is_boundary[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = True
    # Whitespace at the end of a text or before a special token has no text after it, so it must not be split.
    is_boundary[np.maximum(text_offsets - 1, 0)] = False
    for token_bytes in map(str.encode, special_tokens):
        start = raw_bytes.find(token_bytes)
        while start >= 0:
            is_boundary[max(start - 1, 0) : start + len(token_bytes)] = False
            start = raw_bytes.find(token_bytes, start + 1)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _entry_bytes(entry: str) -> bytes:
    return entry.translate(_UNPRINTABLE).encode("latin-1")


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE with no context-dependent options, so that chunks and pre-tokens encode independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model["dropout"]
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.match(_PLAIN_WORD, token["content"])
            for token in config["added_tokens"]
        )
    )

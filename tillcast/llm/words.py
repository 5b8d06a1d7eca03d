"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    to_string_array,
    utf8_bytes,
)

_WHITE_SPACE = b" \t\n\v\f\r"
_IS_NON_WHITE_SPACE = np.array([byte not in _WHITE_SPACE for byte in range(256)])
_IS_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class Words:
    """Word `w` is `data[starts[w]:ends[w]]`. `bounds` holds each text's word offset, `text_bounds` its byte offset."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        int64_view = np.ndarray(len(self.data), "<i8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (int64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        block_idx = concat_ranges(1, extra_blocks)
        tail = (
            int64_view[self.starts[word_idx] + 8 * block_idx]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
        )
        hashes[long_words] = mix64(
            mix64(hashes[long_words])
            + np.add.reduceat(
                mix64(mix64(tail) + block_idx), lengths_to_offsets(extra_blocks)[:-1]
            )
        )
        return hashes

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        words = (
            to_string_array(self.data, offsets)
            .take(np.arange(0, len(offsets) - 1, 2))
            .dictionary_encode()
        )
        return words.dictionary.cast(pa.string()), words.indices.to_numpy()

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets, within its text, of each span from word `first` to `last`."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[np.searchsorted(self.bounds, first, "right") - 1]
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (text_starts, self.starts[first], self.ends[last])
        )
        return starts - text_starts, ends - text_starts


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. A null text has no words."""
    return _split_words(pc.ascii_lower(texts), _IS_NON_WHITE_SPACE)


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercased runs of Unicode letters, marks and digits. A null text has no words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return _split_words(normalized, _IS_ALPHANUMERIC)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each full sliding window of `width` words."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = np.zeros(count, np.int64)
    for offset in range(width):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes (`width` whitespace-delimited words), with per-text offsets.

    A text shorter than `width` words produces a single shingle, and a text with no words produces none.
    """
    words = split_on_whitespace(texts)
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(lengths + padding - width + 1, 0)
    shingles = ngram_hashes(hashes, width)[
        concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    ]
    bounds = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    return shingles[is_first[:-1]], bounds - np.searchsorted(
        np.flatnonzero(~is_first), bounds
    )


def _split_words(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    # Append a space to each text so that its last word does not merge with the first word of the next.
    data, text_bounds = utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds))

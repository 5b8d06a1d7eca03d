"""NumPy and Arrow helpers for executor-side code.

Ragged lists are stored as one flat array plus *offsets*: list `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of whole texts, about `target_bytes` per slice, to bound a task's working memory."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the zero-copy inverse of `utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_to_numpy(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return (values ^ (values >> 31)).view(np.int64)


def sum_counts_by_key(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]], max_keys: float = np.inf
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum counts by key, yielding batches sorted by key. Partial sums are flushed once they reach `max_keys` keys."""
    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    num_pending_keys = 0

    def merge_buffer() -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer))
        buffer.clear()
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = run_offsets(keys)[:-1]
        return keys[starts], np.add.reduceat(counts, starts)

    for batch in partial_counts:
        buffer.append(batch)
        num_pending_keys += len(batch[0])
        # Defer merging until enough keys are buffered, to keep the amortized cost per key constant.
        if 2 * num_pending_keys >= len(buffer[0][0]):
            buffer.append(merge_buffer())
            num_pending_keys = 0
            if len(buffer[0][0]) >= max_keys:
                yield buffer.pop()
    if buffer:
        yield merge_buffer()

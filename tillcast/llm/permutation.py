"""A keyed permutation of `range(size)` that any task can evaluate at any index without a lookup table."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillcast.llm.arrays import mix64

FEISTEL_STEPS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the next power of four, with cycle-walking to map results back into `range(size)`.

    See Black and Rogaway, "Ciphers with arbitrary finite domains", 2002. Suitable for shuffling, not for encryption.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, range(FEISTEL_STEPS))
        )

    def backward(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(
            slots, lambda values: self._network(values, range(FEISTEL_STEPS)[::-1])
        )

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        round_keys = mix64(
            mix64(np.array([self.key], np.int64)) + np.arange(FEISTEL_STEPS)
        )
        left, right = values >> half_bits, values & mask
        for round_index in rounds:
            left, right = right, left ^ (mix64(right + round_keys[round_index]) & mask)
        return right << half_bits | left

    def _walk(
        self, values: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(values, np.int64)
        if np.any((values < 0) | (values >= self.size)):
            raise ValueError(f"a value lies outside range({self.size})")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = network(values[pending])
            pending = pending[values[pending] >= self.size]
        return values

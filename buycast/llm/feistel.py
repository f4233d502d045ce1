"""A keyed permutation of `0 .. count - 1` that requires no lookup table or sort."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np

from buycast.llm.arrays import mix64


class FeistelPermutation:
    """An eight-round Feistel network on the smallest even bit width that fits `count` values.

    Out-of-range outputs are fed back through the network until they are in range (cycle walking),
    which keeps the mapping bijective and takes fewer than four passes on average.
    """

    def __init__(self, count: int, key: str) -> None:
        self._count = count
        self._half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
        self._keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to `indices`."""
        return self._walk(indices, self._keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to `indices`."""
        return self._walk(indices, self._keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        values = indices.astype(np.uint64)
        mask = (1 << self._half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ mix64(right + key) & mask
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self._count]
        return values.astype(np.int64)

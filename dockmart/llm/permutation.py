"""A seeded, invertible permutation of ``range(size)`` for any size, computed independently for each index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from dockmart.llm.arrays import random_keys, mix64

ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """Permutes the integers below the next power of four with a Feistel network. The network is reapplied until
    the result is below ``size`` (cycle walking), which takes at most four passes on average.
    """

    size: int
    seed: int

    def forward(self, indices: ArrayLike) -> np.ndarray:
        """Apply the permutation to ``indices``."""
        return self._walk(indices, random_keys(self.seed, ROUNDS))

    def backward(self, indices: ArrayLike) -> np.ndarray:
        """Apply the inverse permutation to ``indices``."""
        return self._walk(indices, random_keys(self.seed, ROUNDS)[::-1])

    def _walk(self, indices: ArrayLike, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie between 0 and {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds, then swap the halves so that reversing the round keys inverts the network."""
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        shift = np.uint64(half_bits)
        mask = np.uint64(2**half_bits - 1)
        left, right = values >> shift, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return right << shift | left

"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019) on word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dockmart.llm.arrays import random_keys, mix64, split_words

# Maximum number of hash values held in memory at once. For very long texts, hash functions are applied in batches.
_MAX_CELLS = 2**22


@dataclass(frozen=True)
class OrderMinHash:
    """Each of ``samples`` hash functions selects a text's ``minima`` lowest-hashing shingles, kept in text order.

    Two texts get the same key from a hash function only if it selects the same shingles in the same order. For
    texts with an edit similarity of 0.8, the collision probability is about ``(2/3) ** minima`` or more. With the
    defaults, the false negative rate (no shared key) is about 1 in 75,000 at 0.8, and 1 in 10^11 at 0.9.
    """

    shingle_words: int = 5
    minima: int = 3
    samples: int = 32
    seed: int = 0

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the case-insensitive hashes of each text's word shingles, in text order.

        A text that is empty or has fewer than ``shingle_words`` words yields a single shingle.
        """
        words = split_words(texts)
        lowercase_words = (
            pc.utf8_lower(words.distinct)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_words),
            np.uint64,
            len(lowercase_words),
        )
        width = self.shingle_words
        weights = self._odd_numbers[: self.shingle_words]
        padded = (
            hashes if len(hashes) >= width else np.pad(hashes, (0, width - len(hashes)))
            for hashes in words.by_text(word_hashes)
        )
        return [np.convolve(hashes, weights, "valid") for hashes in padded]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH key per hash function."""
        occurrence_hashes = hash_with_occurrence_index(shingles)
        values = occurrence_hashes.astype(np.uint32)
        multipliers = self._odd_numbers[: self.samples].astype(np.uint32)
        batch_size = max(1, _MAX_CELLS // len(values))
        batches = (
            multipliers[start : start + batch_size]
            for start in range(0, self.samples, batch_size)
        )
        min_indices = np.vstack(
            [self._places_of_minima(np.outer(batch, values)) for batch in batches]
        )
        ordered_minima = occurrence_hashes[np.sort(min_indices, axis=1)]
        combined = ordered_minima @ self._odd_numbers[: min_indices.shape[1]]
        return mix64(combined + np.arange(self.samples, dtype=np.uint64)).view(np.int64)

    @cached_property
    def _odd_numbers(self) -> np.ndarray:
        return random_keys(
            self.seed, max(self.samples, self.shingle_words, self.minima)
        ) | np.uint64(1)

    def _places_of_minima(self, hashes: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(hashes))
        min_indices = []
        for _ in range(min(self.minima, hashes.shape[1])):
            min_indices.append(hashes.argmin(axis=1))
            hashes[row_indices, min_indices[-1]] = 2**32 - 1
        return np.stack(min_indices, axis=1)


def hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so that repeated shingles in a text get distinct hashes."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return mix64(shingles)
    occurrence_indices = np.empty(len(shingles), np.uint64)
    occurrence_indices[np.argsort(shingles, kind="stable")] = np.arange(
        len(sorted_shingles)
    ) - np.searchsorted(sorted_shingles, sorted_shingles)
    return mix64(shingles + occurrence_indices)

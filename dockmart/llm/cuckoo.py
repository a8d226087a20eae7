"""A vectorized cuckoo filter (Fan et al., 2014) over arrays of 64-bit keys.

Each key is stored as a 16-bit fingerprint in one of its two candidate buckets, each with four slots. There are no
false negatives, and the false positive rate is about 1 in 10,000.
"""

from __future__ import annotations

import numpy as np

from dockmart.llm.arrays import mix64

SLOTS, MAX_KICKS, MAX_LOAD = 4, 500, 0.95

_EMPTY = 0


class CuckooFilter:
    """A cuckoo filter deserialized from ``content`` (see :meth:`to_bytes`), or a small empty one by default."""

    def __init__(self, content: bytes | None = None) -> None:
        self._table = (
            np.frombuffer(content or bytes(512), "<u2").reshape(-1, SLOTS).copy()
        )

    def __len__(self) -> int:
        return int(np.count_nonzero(self._table))

    def to_bytes(self) -> bytes:
        """Serialize the fingerprint table."""
        return self._table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be present."""
        fingerprints, buckets = self._locate(keys)
        candidates = np.hstack(
            [self._table[buckets], self._table[self._other_rows(fingerprints, buckets)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def hits(self, keys: np.ndarray) -> np.ndarray:
        """Simulate calling :meth:`contains` on each key in order and inserting each miss. The filter is unchanged."""
        fingerprints, buckets = self._locate(keys)
        signatures = (
            np.minimum(buckets, self._other_rows(fingerprints, buckets)) << 16
            | fingerprints
        )
        return self.contains(keys) | ~_first_occurrence_mask(signatures)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert ``keys``. If they do not all fit, leave the filter unchanged and return False.

        In each iteration, every bucket accepts one of its pending fingerprints, evicting an entry if it is full.
        Evicted and unplaced fingerprints are retried in their alternate bucket.
        """
        if len(self) + len(keys) > MAX_LOAD * self._table.size:
            return False
        table = self._table.copy()
        rng = np.random.default_rng(0)
        fingerprints, buckets = self._locate(keys)
        for _ in range(MAX_KICKS):
            selected = np.flatnonzero(_first_occurrence_mask(buckets))
            is_free = table[buckets[selected]] == _EMPTY
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS, size=len(selected)),
            )
            table[buckets[selected], slots], fingerprints[selected] = (
                fingerprints[selected],
                table[buckets[selected], slots],
            )
            pending = fingerprints != _EMPTY
            if not pending.any():
                self._table = table
                return True
            fingerprints, buckets = fingerprints[pending], self._other_rows(
                fingerprints[pending], buckets[pending]
            )
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove ``keys``. Each must have been inserted, otherwise a colliding key's fingerprint may be removed."""
        fingerprints, buckets = self._locate(keys)
        for fingerprint, *candidate_buckets in zip(
            fingerprints, buckets, self._other_rows(fingerprints, buckets)
        ):
            index, slot = np.argwhere(self._table[candidate_buckets] == fingerprint)[0]
            self._table[candidate_buckets[index], slot] = _EMPTY

    def resized(self, keys: np.ndarray) -> CuckooFilter:
        """Build a filter at least twice as large from ``keys`` only. Stored fingerprints alone cannot be rehashed."""
        n_bytes = 2 * self._table.nbytes
        while not (new_filter := CuckooFilter(bytes(n_bytes))).insert(keys):
            if n_bytes > 256 * len(keys):
                raise ValueError(f"a key can be held only {2 * SLOTS} times")
            n_bytes *= 2
        return new_filter

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys)
        fingerprints = np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16)
        return fingerprints, hashes.astype(np.int64) & (len(self._table) - 1)

    def _other_rows(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (
            (mix64(fingerprints).astype(np.int64) | 1) & (len(self._table) - 1)
        )


def _first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(values), bool)
    mask[np.unique(values, return_index=True)[1]] = True
    return mask

"""NumPy helpers for word encoding, hashing and index ranges."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. For text ``i``, ``codes[bounds[i]:bounds[i + 1]]`` indexes into ``distinct``."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Map each word to its entry in ``values`` (one per distinct word), returning one array per text."""
        return np.split(values[self.codes], self.bounds[1:-1])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split ``texts`` on ASCII whitespace and dictionary-encode the words. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    bounds = offsets(is_word)[offsets(pc.list_value_length(token_lists).to_numpy())]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given ``lengths``, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def random_keys(seed: int, count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit keys from ``seed``, reproducible across NumPy versions."""
    return mix64(mix64(np.array([seed])) + np.arange(count, dtype=np.uint64))

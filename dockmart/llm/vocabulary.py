"""Text tokenization using tokenizer files from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dockmart.llm.arrays import offsets, split_words

# Limits for each worker's LRU word cache: maximum number of words and maximum bytes per word.
REMEMBERED_WORDS, REMEMBERED_BYTES = 1_500_000, 32

# Uncached words are joined and encoded in batches of this size, which is twice as fast as one call per word.
_WORDS_PER_TEXT = 512


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Load the tokenizer once per process. It defaults to one thread because Spark runs a task on every core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


@cache
def vocabulary_size(path: str) -> int:
    """Return the tokenizer's vocabulary size, including special tokens."""
    return load_tokenizer(path).get_vocab_size()


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id. ``path`` must be available on every node.

    Set ``by_word`` only if the tokenizer discards whitespace and tokenizes each word independently. Each distinct
    word is then encoded once and the results are concatenated, which produces the same ids much faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    @property
    def size(self) -> int:
        """The highest token id plus one."""
        return max(vocabulary_size(self.path), self.end_id + 1)

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype, uint16 or uint32, that fits every token id."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text in full without special tokens, append ``end_id``, and pack the ids as :attr:`dtype`."""
        token_ids = (
            _get_word_cache(self).encode(texts)
            if self.by_word
            else _encode_texts(self, texts.to_pylist())
        )
        return pc.binary_join_element_wise(
            token_ids, np.array(self.end_id, self.dtype).tobytes(), b""
        )


def widened(ids: bytes, dtype: np.dtype) -> bytes:
    """Upcast packed token ids to little-endian uint32, the output format of all operators."""
    return np.frombuffer(ids, dtype).astype("<u4").tobytes()


class _WordCache:
    """An LRU cache of token ids by word, most recent first. Arrow arrays use a fifth of the memory of a dict."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text by concatenating the token ids of its words, and update the cache."""
        words = split_words(texts.cast(pa.string()))
        indices = pc.index_in(self._words, words.distinct)
        hits = indices.drop_null().to_numpy()
        is_unused = indices.is_null()
        misses = np.delete(np.arange(len(words.distinct)), hits)
        new_words = words.distinct.take(misses).to_numpy(zero_copy_only=False).tolist()
        batches = (
            new_words[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(misses), _WORDS_PER_TEXT)
        )
        chunks = [
            self._ids.filter(indices.is_valid()),
            *(_encode_words(self._vocabulary, batch) for batch in batches),
        ]
        ids = pa.concat_arrays(chunks).take(np.argsort(np.concatenate([hits, misses])))

        is_cacheable = pc.less_equal(pc.binary_length(words.distinct), REMEMBERED_BYTES)
        self._words, self._ids = (
            pa.concat_arrays([current.filter(is_cacheable), cached.filter(is_unused)])[
                :REMEMBERED_WORDS
            ]
            for current, cached in ((words.distinct, self._words), (ids, self._ids))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, ids.take(words.codes)), b""
        )


_get_word_cache = cache(_WordCache)


def _encode_texts(vocabulary: Vocabulary, texts: list[str]) -> pa.BinaryArray:
    encodings = load_tokenizer(vocabulary.path).encode_batch_fast(
        texts, add_special_tokens=False
    )
    dtype = vocabulary.dtype
    return pa.array(
        [np.array(encoding.ids, dtype).tobytes() for encoding in encodings], pa.binary()
    )


def _encode_words(vocabulary: Vocabulary, words: list[str]) -> pa.BinaryArray:
    """Encode ``words`` as one text, then split the ids at word boundaries using the token offsets."""
    encoding = load_tokenizer(vocabulary.path).encode(
        " ".join(words), add_special_tokens=False
    )
    ids = np.array(encoding.ids, vocabulary.dtype)
    token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64, len(ids))
    bounds = (
        np.searchsorted(
            token_starts, offsets(np.fromiter(map(len, words), np.int64) + 1)
        )
        * ids.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(words),
        [None, *map(pa.py_buffer, (bounds.astype(np.int32), ids))],
    )

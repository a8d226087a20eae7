"""Lossless conversion between text and token ids, with special tokens (markers) that input text cannot produce."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken

from dockmart.llm.vocabulary import load_tokenizer

# Pre-tokenization regex for byte-level BPE. Rank files do not include it.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex overflows its stack on a million consecutive whitespace characters, so split after runs of this length.
_MAX_WHITESPACE_RUN = 2**16


class TokenizerCodec:
    """A codec backed by a ``tokenizers`` file. Marker ids start immediately after the vocabulary."""

    def __init__(self, path: str, markers: Sequence[str]) -> None:
        self._tokenizer = load_tokenizer(path)
        self._markers = markers
        self.first_marker = self._tokenizer.get_vocab_size()

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids. The output never contains marker ids."""
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return encoding.ids

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, including markers."""
        decode = self._tokenizer.decode
        first_marker = self.first_marker
        prefix, *segments = (
            segment.tolist()
            for segment in np.split(ids, np.flatnonzero(ids >= first_marker))
        )
        texts = (
            self._markers[segment[0] - first_marker] + decode(segment[1:], False)
            for segment in segments
        )
        return decode(prefix, False) + "".join(texts)


class RankCodec:
    """A byte-level codec backed by a ``tiktoken`` rank file, which produces the same ids several times faster.

    By convention, the id after the last rank is reserved for the end-of-text token. Marker ids follow it.
    """

    def __init__(self, path: str, markers: Sequence[str]) -> None:
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        self.first_marker = max(ranks.values()) + 2
        marker_ids = {
            marker: token_id
            for token_id, marker in enumerate(markers, self.first_marker)
        }
        self._ranks = tiktoken.Encoding(
            path,
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=marker_ids,
        )

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids. The output never contains marker ids."""
        ids, start = [], 0
        for end in range(_MAX_WHITESPACE_RUN, len(text), _MAX_WHITESPACE_RUN):
            if text[end - _MAX_WHITESPACE_RUN : end].isspace():
                ids += self._ranks.encode_ordinary(text[start:end])
                start = end
        return ids + self._ranks.encode_ordinary(text[start:])

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, including markers."""
        return self._ranks.decode(ids.tolist())


@cache
def load_codec(path: str, markers: tuple[str, ...]) -> TokenizerCodec | RankCodec:
    """Load the codec that matches the file extension. The result is cached per process."""
    return (RankCodec if path.endswith(".tiktoken") else TokenizerCodec)(path, markers)

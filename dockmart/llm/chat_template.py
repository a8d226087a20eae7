"""ChatML-style template that formats each turn as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and
another newline.

Each ``<|`` in the text is escaped by inserting a backslash between the two characters, in addition to any already
there. This prevents special token injection and is reversed by removing one backslash. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote, unquote

import numpy as np

from dockmart.llm.text_codec import load_codec

MARKERS = TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape sequences in ``text`` that could be mistaken for special tokens."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template backed by a lossless tokenizer: a ``tokenizers`` file or a ``.tiktoken`` rank file.

    The two special tokens use the first ids after the tokenizer's vocabulary. The loss mask covers the text of
    ``trained_role`` turns, plus their end-of-turn token if ``train_on_end`` is set.
    """

    tokenizer_path: str
    trained_role: str = "assistant"
    train_on_end: bool = False

    def encode(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for one turn."""
        prefix, suffix = _turn_prefix_and_suffix(self.tokenizer_path, role)
        body = load_codec(self.tokenizer_path, MARKERS).encode(escape(text))
        token_ids = np.array([*prefix, *body, *suffix], np.int32)
        loss_mask = np.zeros(len(token_ids), bool)
        loss_mask[len(prefix) : len(prefix) + len(body) + self.train_on_end] = (
            role == self.trained_role
        )
        return token_ids, loss_mask

    def decode(self, token_ids: Sequence[int]) -> str:
        """Decode ``token_ids`` to formatted text."""
        return load_codec(self.tokenizer_path, MARKERS).decode(
            np.asarray(token_ids, np.int32)
        )


@lru_cache(maxsize=256)
def _turn_prefix_and_suffix(
    tokenizer_path: str, role: str
) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Return the token ids that precede and follow the text of a turn."""
    codec = load_codec(tokenizer_path, MARKERS)
    return (codec.first_marker, *codec.encode(f"{quote(role)}\n")), (
        codec.first_marker + 1,
        *codec.encode("\n"),
    )

"""Format conversations as prefix trees so that shared leading turns are computed only once.

Sorting conversations by their turns puts each tree in depth-first order. A single pass then emits only the turns
after the prefix shared with the previous conversation. Range partitioning limits skew: even a prefix shared by
a third of all conversations is spread across many tasks and trees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from dockmart.llm.arrays import concat_ranges
from dockmart.llm.chat_template import ChatTemplate, parse_turns, unescape
from dockmart.llm.columns import text_or_empty
from dockmart.llm.tasks import Columns, as_columns, map_partitions

_INTERVALS = "array<struct<start: int, end: int>>"
_TREE_COLUMNS = {
    "input_ids": "array<int>",
    "position_ids": "array<int>",
    "loss_mask": "array<boolean>",
    "nodes": f"array<struct<start: int, end: int, ancestors: {_INTERVALS}, n_conversations: int>>",
    "conversations": "array<struct<conv_id: long, node: int>>",
}
_DECODED_COLUMNS = {
    "conv_id": "long",
    "formatted": "string",
    "turns": "array<struct<role: string, text: string>>",
    "loss_text": "string",
}

# Approximate output batch size, in tokens when encoding and in characters when decoding.
_BATCH_SIZE = 2**18


def build_prefix_trees(
    conversations: DataFrame, template: ChatTemplate, *, tree_tokens: int = 16_384
) -> DataFrame:
    """Build prefix trees from rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per tree.

    Each tree has ``input_ids`` in depth-first order, ``position_ids`` relative to the conversation start, and a
    ``loss_mask``. Each entry in ``nodes`` is a turn spanning ``[start, end)`` and shared by ``n_conversations``;
    weight its loss by that count to match training on separate conversations. A token attends to earlier tokens
    in its node and to the node's ``ancestors``, given as half-open intervals. The ``conversations`` column maps
    each conversation to its final ``node``.

    A new tree starts when the token or conversation count would exceed ``tree_tokens``. Each conversation is a
    single record and is never split or truncated: one that exceeds the limit gets its own tree.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows remain separate turns. Rows with a null ``conv_id`` form one conversation. Empty input
    produces empty output.
    """
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").cast("long"),
        role,
        text_or_empty(),
    )
    grouped_df = conversations.groupBy(
        col("conv_id").cast("long").alias("conv_id")
    ).agg(sort_array(collect_list(turn)).alias("turns"))
    keyed_df = grouped_df.withColumn(
        "path", transform("turns", lambda turn: xxhash64(turn["role"], turn["text"]))
    )
    sorted_df = keyed_df.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        trees = _build_trees(rows, template, tree_tokens)
        sized_records = (
            (tree.size + len(tree.conversations), tree.record()) for tree in trees
        )
        return _batch_records(sized_records, _TREE_COLUMNS)

    return map_partitions(
        sorted_df.select("conv_id", "turns.role", "turns.text"),
        encode_partition,
        _to_ddl(_TREE_COLUMNS),
    )


def decode_conversations(trees_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, its ``turns`` and the unescaped ``loss_text`` selected by the mask.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trees = (tree for batch in batches for tree in batch.to_struct_array())
        records = (record for tree in trees for record in _decode(tree, template))
        return _batch_records(
            ((len(record[1]), record) for record in records), _DECODED_COLUMNS
        )

    projected_df = trees_df.select("input_ids", "loss_mask", "nodes", "conversations")
    return map_partitions(projected_df, decode_partition, _to_ddl(_DECODED_COLUMNS))


class _Turn(NamedTuple):
    said: tuple[str, str]
    ids: np.ndarray
    mask: np.ndarray


@dataclass
class _Tree:
    size: int = 0
    tokens: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)
    branch: list[int] = field(default_factory=list)

    def add(self, conv_id: int | None, turns: list[_Turn], prefix_len: int) -> None:
        """Add a conversation that shares its first ``prefix_len`` turns with the previous one."""
        del self.branch[prefix_len:]
        for turn in turns[prefix_len:]:
            self._extend_branch(turn)
        for node in self.branch:
            self.nodes[node]["n_conversations"] += 1
        self.conversations.append((conv_id, self.branch[-1]))

    def record(self) -> tuple:
        """Return the tree as an output row."""
        return *map(np.concatenate, zip(*self.tokens)), self.nodes, self.conversations

    def _extend_branch(self, turn: _Turn) -> None:
        ancestors = (
            _attention_intervals(self.nodes[self.branch[-1]]) if self.branch else []
        )
        start = self.size
        position = sum(interval["end"] - interval["start"] for interval in ancestors)
        self.size += len(turn.ids)
        self.tokens.append(
            (
                turn.ids,
                np.arange(position, position + len(turn.ids), dtype=np.int32),
                turn.mask,
            )
        )
        self.branch.append(len(self.nodes))
        self.nodes.append(
            {
                "start": start,
                "end": self.size,
                "ancestors": ancestors,
                "n_conversations": 0,
            }
        )


def _attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _build_trees(
    rows: Iterable[dict], template: ChatTemplate, limit: int
) -> Iterator[_Tree]:
    tree, turns = _Tree(), []
    for row in rows:
        messages = list(zip(row["role"], row["text"]))
        prefix_len = 0
        while (
            prefix_len < min(len(messages), len(turns))
            and messages[prefix_len] == turns[prefix_len].said
        ):
            prefix_len += 1
        new_turns = [
            _Turn(message, *template.encode(*message))
            for message in messages[prefix_len:]
        ]
        turns = turns[:prefix_len] + new_turns
        new_size = tree.size + sum(len(turn.ids) for turn in new_turns)
        if tree.conversations and (
            not prefix_len or new_size > limit or len(tree.conversations) >= limit
        ):
            yield tree
            tree, prefix_len = _Tree(), 0
        tree.add(row["conv_id"], turns, prefix_len)
    if tree.conversations:
        yield tree


def _decode(tree: pa.StructScalar, template: ChatTemplate) -> Iterator[tuple]:
    input_ids, loss_mask = (
        tree[name].values.to_numpy(zero_copy_only=False)
        for name in ("input_ids", "loss_mask")
    )
    for conversation in tree["conversations"].as_py():
        intervals = _attention_intervals(tree["nodes"][conversation["node"]].as_py())
        indices = concat_ranges(
            *np.array(
                [(interval["start"], interval["end"]) for interval in intervals]
            ).T
        )
        token_ids = input_ids[indices]
        loss_intervals = np.flatnonzero(
            np.diff(loss_mask[indices], prepend=False, append=False)
        ).reshape(-1, 2)
        loss_text = "".join(
            unescape(template.decode(token_ids[start:end]))
            for start, end in loss_intervals
        )
        formatted = template.decode(token_ids)
        yield conversation["conv_id"], formatted, parse_turns(formatted), loss_text


def _batch_records(
    sized_records: Iterable[tuple[int, tuple]], column_names: Iterable[str]
) -> Iterator[Columns]:
    batch, batch_size = [], 0
    for size, record in sized_records:
        batch.append(record)
        batch_size += size
        if batch_size >= _BATCH_SIZE:
            yield as_columns(batch, column_names)
            batch, batch_size = [], 0
    if batch:
        yield as_columns(batch, column_names)


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

"""Distributed counting of the shingles in each text that occur only within its own cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockmart.llm.order_minhash import OrderMinHash, hash_with_occurrence_index
from dockmart.llm.tasks import Columns, map_batches, map_groups

_ENTRY_COLUMNS = ["shingles", "components", "nodes"]
_SHARED = -1

# A shingle that occurs more than this many times in a batch is emitted once and marked as shared.
_FREQUENCY_THRESHOLD = 32

# Approximate maximum number of shingles that one task counts at once.
_SHINGLES_PER_PARTITION = 2**20


def count_exclusive_shingles(
    texts_df: DataFrame, minhash: OrderMinHash, n_shingles: int
) -> DataFrame:
    """Count each node's cluster-exclusive shingles as ``own_shingles``, omitting nodes that have none.

    ``texts_df`` must have ``node``, ``component`` (non-negative) and ``text`` columns. ``n_shingles`` is an upper
    bound on the total shingle count. Shingles are hash-partitioned and shuffled as arrays. To avoid skew from a
    common passage or a very large cluster, frequent shingles are treated as shared, so counts are lower bounds.
    """
    n_partitions = n_shingles // _SHINGLES_PER_PARTITION + 1

    def partition_shingles(batch: pa.RecordBatch) -> Columns:
        hashes_by_text = [
            hash_with_occurrence_index(shingles).view(np.int64)
            for shingles in minhash.shingles(batch["text"])
        ]
        lengths = [len(hashes) for hashes in hashes_by_text]
        id_columns = (
            np.repeat(batch[name].to_numpy(), lengths) for name in ("component", "node")
        )
        entries = _collapse_shared_shingles(
            np.concatenate(hashes_by_text), *id_columns, most=_FREQUENCY_THRESHOLD
        )
        order = np.argsort(entries[0] % n_partitions)
        partition_ids, offsets = np.unique(
            entries[0][order] % n_partitions, return_index=True
        )
        list_arrays = (
            pa.ListArray.from_arrays(np.append(offsets, len(order)), values[order])
            for values in entries
        )
        return {"part": partition_ids, **dict(zip(_ENTRY_COLUMNS, list_arrays))}

    def count_by_node(partition: pa.Table) -> Columns:
        *_, nodes = _collapse_shared_shingles(
            *(
                partition[name].combine_chunks().flatten().to_numpy()
                for name in _ENTRY_COLUMNS
            )
        )
        node_ids, counts = np.unique(nodes[nodes != _SHARED], return_counts=True)
        return {"node": node_ids, "n": counts}

    partitioned_df = map_batches(
        texts_df,
        partition_shingles,
        "part long, " + ", ".join(f"{name} array<long>" for name in _ENTRY_COLUMNS),
    )
    return (
        map_groups(partitioned_df, ["part"], count_by_node, "node long, n long")
        .groupBy("node")
        .agg(F.sum("n").alias("own_shingles"))
    )


def _collapse_shared_shingles(
    shingles: np.ndarray,
    components: np.ndarray,
    nodes: np.ndarray,
    most: float = np.inf,
) -> list[np.ndarray]:
    """Collapse each shingle found in multiple components, or in more than ``most`` nodes, to one ``_SHARED`` entry."""
    unique_shingles, first_indices, codes, counts = np.unique(
        shingles, return_index=True, return_inverse=True, return_counts=True
    )
    is_shared = counts > most
    is_shared[codes[components != components[first_indices][codes]]] = True
    is_exclusive = ~is_shared[codes]
    sentinels = np.full(np.count_nonzero(is_shared), _SHARED)
    id_columns = (
        np.concatenate([values[is_exclusive], sentinels])
        for values in (components, nodes)
    )
    return [
        np.concatenate([shingles[is_exclusive], unique_shingles[is_shared]]),
        *id_columns,
    ]

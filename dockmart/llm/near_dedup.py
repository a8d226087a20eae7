"""Near-duplicate detection: Order MinHash generates candidates and banded alignment verifies them.

1. Each distinct text becomes a node and is sketched. Nodes that share an LSH key are candidates.
2. Buckets with the same minimum node are merged into one candidate group (the ``circle`` column). Near duplicates
   share most of their keys, so a text is shuffled to a few groups instead of dozens of buckets, and every
   candidate pair still shares a group.
3. Groups are split into blocks of bounded size, and a task links the nodes within a block. A few nodes are
   replicated to a second block, which connects a very large set of near duplicates into one cluster in linear time.
4. Any remaining edges between the blocks of a group are found exactly. A node with too many shingles exclusive to
   its own cluster cannot match another cluster and is pruned, which removes texts that only share a passage. The
   rest are compared block by block, skipping pairs already known to be in the group's largest cluster.

Buckets are never capped and pairs are never materialized: tasks return only the edges that merge two clusters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftleft,
    struct,
    unhex,
    when,
    xxhash64,
)

from dockmart.llm.alignment import merge_similar_clusters
from dockmart.llm.columns import ROW_KEY_TYPE, row_key, row_struct, text_or_empty
from dockmart.llm.order_minhash import OrderMinHash
from dockmart.llm.own_shingles import count_exclusive_shingles
from dockmart.llm.tasks import Columns, map_batches, map_groups
from dockmart.operators.graph import connected_components
from dockmart.operators.joins import lookup_join
from dockmart.operators.ranking import first_per_key
from dockmart.storage.workspace import Stage, materialize, staging

# In a candidate group with several blocks, one in this many nodes is replicated to a second block.
_VISITORS_PER_BLOCK = 16


@dataclass(frozen=True)
class NearDeduplicator:
    """Clusters texts by linking pairs whose shingle sequences have an edit similarity of at least ``similarity``.

    A cluster is a connected component of those links. A block holds about ``block_texts`` texts or
    ``block_shingles`` shingles, whichever is reached first; neither affects which candidates are considered.
    """

    similarity: float = 0.8
    sketch: OrderMinHash = OrderMinHash()
    block_texts: int = 256
    block_shingles: int = 2**19

    def classes(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, its cluster's ``class_id`` and ``class_size``, and whether it is ``kept``.

        The smallest id in a cluster is the cluster id, and its row is kept. Null ids sort last, and only one of a
        set of duplicate rows is kept. Case and whitespace are ignored, so null, empty and blank texts form one
        cluster. A text shorter than a shingle only matches texts with the same words; long texts are sketched and
        aligned without truncation. Empty input gives empty output.
        """
        return self._classified(docs_df).select(
            "row_key.doc_id", "class_id", "class_size", "kept"
        )

    def keep(self, docs_df: DataFrame) -> DataFrame:
        """Deduplicate ``docs_df``, returning the rows that :meth:`classes` keeps with all their columns."""
        kept_keys_df = self._classified(docs_df).filter("kept").select("row_key")
        return _deduplicate_and_join(
            docs_df.select(row_key(), row_struct()), kept_keys_df
        ).select("row.*")

    def _classified(self, docs_df: DataFrame) -> DataFrame:
        texts_df = docs_df.select(row_key(), text_or_empty())
        with staging(docs_df.sparkSession) as stage:
            sketches_df = stage(self._sketched(texts_df))
            nodes_df = stage(
                first_per_key(sketches_df, ["digest"], [col("row")]).withColumnRenamed(
                    "row", "node"
                )
            )
            members_df = stage(
                _deduplicate_and_join(texts_df, self._circles(nodes_df, stage)).drop(
                    "row_key"
                )
            )
            components_df = connected_components(
                self._links(
                    _assign_blocks(members_df).withColumn("component", col("node"))
                )
            )
            digest_components_df = _with_components(nodes_df, components_df).select(
                "digest", "component"
            )
            multi_block_df = members_df.filter(col("blocks") > 1)
            if not multi_block_df.isEmpty():
                merge_map_df = connected_components(
                    self._links(
                        self._tiles(
                            stage(self._undecided(multi_block_df, components_df))
                        )
                    )
                )
                merged_df = lookup_join(
                    digest_components_df,
                    merge_map_df.toDF("component", "merged"),
                    ["component"],
                )
                digest_components_df = merged_df.select(
                    "digest", coalesce("merged", "component").alias("component")
                )
            clustered_df = stage(
                lookup_join(
                    sketches_df.select("row", "row_key", "digest"),
                    digest_components_df,
                    ["digest"],
                    "inner",
                )
            )
            return materialize(_label_clusters(clustered_df), "near-duplicate-classes")

    def _sketched(self, texts_df: DataFrame) -> DataFrame:
        """Compute each row's sketch and add a unique ``row`` id, which is stable only once materialized."""

        def sketch_batch(batch: pa.RecordBatch) -> Columns:
            shingles_by_text = self.sketch.shingles(batch["text"])
            return {
                "row_key": batch["row_key"],
                "digest": batch["digest"],
                "length": [len(shingles) for shingles in shingles_by_text],
                "keys": [self.sketch.keys(shingles) for shingles in shingles_by_text],
            }

        schema = f"row_key {ROW_KEY_TYPE}, digest binary, length long, keys array<long>"
        sketches_df = map_batches(
            texts_df.withColumn("digest", unhex(sha2("text", 224))),
            sketch_batch,
            schema,
        )
        return sketches_df.withColumn("row", monotonically_increasing_id())

    def _circles(self, nodes_df: DataFrame, stage: Stage) -> DataFrame:
        """Return the members of each candidate group (``circle``) with the group's number of ``blocks``."""
        node_keys_df = nodes_df.select("node", explode("keys").alias("key"))
        buckets_df = node_keys_df.groupBy("key").agg(
            F.min("node").alias("circle"), count("*").alias("size")
        )
        shared_buckets_df = buckets_df.filter(col("size") > 1).hint("shuffle_hash")
        memberships_df = (
            lookup_join(node_keys_df, shared_buckets_df, ["key"], "inner")
            .select("circle", "node")
            .distinct()
        )
        members_df = stage(
            memberships_df.join(nodes_df.select("node", "row_key", "length"), "node")
        )
        block_counts_df = members_df.groupBy("circle").agg(
            self._blocks_for(count("*"), F.sum("length")).alias("blocks")
        )
        return lookup_join(members_df, block_counts_df, ["circle"], "inner")

    def _blocks_for(self, n_texts: Column, n_shingles: Column) -> Column:
        return ceil(
            greatest(n_texts / self.block_texts, n_shingles / self.block_shingles)
        )

    def _undecided(
        self, multi_block_df: DataFrame, components_df: DataFrame
    ) -> DataFrame:
        """Return the members that could still match another cluster. Each cluster-exclusive shingle costs one edit."""
        texts_df = _with_components(
            first_per_key(
                multi_block_df.select("node", "text"), ["node"], [col("node")]
            ),
            components_df,
        )
        [n_shingles] = multi_block_df.agg(F.sum("length")).first()
        counts_df = multi_block_df.join(
            count_exclusive_shingles(texts_df, self.sketch, n_shingles), "node", "left"
        )
        within_edit_budget = (
            coalesce("own_shingles", lit(0))
            <= col("length") * (1 - self.similarity) + 1e-9
        )
        return _with_components(counts_df.filter(within_edit_budget), components_df)

    def _tiles(self, members_df: DataFrame) -> DataFrame:
        """Re-block each group, giving its largest cluster separate blocks, and pair each remaining block with all blocks."""
        cluster_sizes_df = members_df.groupBy("circle", "component").agg(
            count("*").alias("n"), F.sum("length").alias("length")
        )
        largest = F.max(struct("n", "length", "component"))
        layouts_df = cluster_sizes_df.groupBy("circle").agg(
            largest["component"].alias("largest"),
            self._blocks_for(largest["n"], largest["length"]).alias("inner"),
            self._blocks_for(
                F.sum("n") - largest["n"], F.sum("length") - largest["length"]
            ).alias("outer"),
        )
        n_largest_blocks = col("inner")
        n_other_blocks = col("outer")
        is_in_largest = col("component") == col("largest")
        block_pairs_df = lookup_join(
            members_df, layouts_df.filter(n_other_blocks > 0), ["circle"], "inner"
        ).select(
            "circle",
            "component",
            "text",
            when(is_in_largest, n_other_blocks + _hash_choice(n_largest_blocks))
            .otherwise(_hash_choice(n_other_blocks))
            .alias("own"),
            explode(
                sequence(
                    lit(0),
                    when(is_in_largest, n_other_blocks).otherwise(
                        n_other_blocks + n_largest_blocks
                    )
                    - 1,
                )
            ).alias("met"),
        )
        return block_pairs_df.withColumn(
            "block", shiftleft(least("own", "met"), 32) + greatest("own", "met")
        )

    def _links(self, blocks_df: DataFrame) -> DataFrame:
        """Within each block, emit an edge from each ``component`` to the smallest component it merges with."""

        def find_edges(block: pa.Table) -> Columns:
            old_labels = block["component"].to_numpy()
            new_labels = merge_similar_clusters(
                self.sketch.shingles(block["text"].combine_chunks()),
                old_labels,
                self.similarity,
            )
            merged_labels, first_indices = np.unique(
                old_labels[old_labels != new_labels], return_index=True
            )
            return {
                "node": merged_labels,
                "other": new_labels[old_labels != new_labels][first_indices],
            }

        projected_df = blocks_df.select("circle", "block", "component", "text")
        return map_groups(
            projected_df, ["circle", "block"], find_edges, "node long, other long"
        )


def _deduplicate_and_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join on ``row_key``. Duplicate rows are dropped before the shuffle, as they would all skew into one task."""
    return first_per_key(df, ["row_key"], [col("row_key")]).join(
        lookup_df.hint("shuffle_hash"), "row_key"
    )


def _hash_choice(n_choices: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("circle", "node", lit(salt)), n_choices)


def _assign_blocks(members_df: DataFrame) -> DataFrame:
    primary_block = _hash_choice(col("blocks"))
    secondary_block = when(
        _hash_choice(lit(_VISITORS_PER_BLOCK), 1) == 0, _hash_choice(col("blocks"), 2)
    ).otherwise(primary_block)
    return members_df.withColumn(
        "block", explode(array_distinct(array(primary_block, secondary_block)))
    )


def _with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    return df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _label_clusters(df: DataFrame) -> DataFrame:
    doc_id = col("row_key.doc_id")
    representative = F.min(struct(doc_id.isNull(), doc_id, "digest", "row"))
    clusters_df = df.groupBy("component").agg(
        representative["doc_id"].alias("class_id"),
        representative["row"].alias("kept_row"),
        count("*").alias("class_size"),
    )
    labelled_df = lookup_join(df, clusters_df, ["component"], "inner")
    return labelled_df.select(
        "row_key",
        "class_id",
        "class_size",
        (col("row") == col("kept_row")).alias("kept"),
    )

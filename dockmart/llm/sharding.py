"""Deterministic shuffling of a corpus into shards with balanced row counts.

Rows are numbered in id order, and a Feistel permutation maps each row number to a position in the shuffled
corpus. Positions are assigned to shards round-robin. A row's shard and slot therefore depend only on its number,
the row count and the seed. The mapping is invertible, so a reader needs no index to resume or seek.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, split

from dockmart.llm.columns import document_id, text_or_empty
from dockmart.llm.permutation import FeistelPermutation
from dockmart.llm.tasks import ship_library
from dockmart.session import get_shuffle_partitions


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with a zero-based ``row_number``, ``shard`` and ``slot``.

    Slots are contiguous and shard sizes differ by at most one. The result is independent of input partitioning.
    Null texts become empty strings; text length has no effect. Null ids are numbered first, and duplicate ids
    are ordered by text. Duplicate rows each get their own slot, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, n_rows = _assign_row_numbers(
        docs.select(document_id(), text_or_empty())
    )
    permutation = FeistelPermutation(n_rows, seed)
    ship_library(docs.sparkSession)

    @arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return numbered_df.withColumn("position", permute_row_numbers("row_number")).select(
        *numbered_df.columns,
        (col("position") % shards).cast("int").alias("shard"),
        expr(f"position div {shards:d}").alias("slot"),
    )


def row_numbers_at(
    shard: int, slots: ArrayLike, n_rows: int, shards: int, seed: int = 0
) -> np.ndarray:
    """Return the row numbers that :func:`assign_shards` maps to the given ``slots`` of ``shard``."""
    return FeistelPermutation(n_rows, seed).backward(np.asarray(slots) * shards + shard)


def write_shards(
    sharded_df: DataFrame, folder: str, *, file_rows: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` as Parquet, sorted by slot.

    Slot ``s`` is row ``s % file_rows`` of the single file in ``shard=.../part=<s // file_rows>``.
    """
    parts_df = sharded_df.withColumn(
        "part", expr(f"slot div {file_rows:d}")
    ).repartition("shard", "part")
    parts_df.sortWithinPartitions("shard", "part", "slot").write.parquet(
        folder, partitionBy=["shard", "part"]
    )


def _assign_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` with a global ``row_number`` column, along with the total row count.

    Id ranges and their counts are computed from the id column alone. The texts are then shuffled once, and each
    range is numbered independently, offset by the rows in earlier ranges. The bounds only affect load balancing.
    """
    n_ranges = get_shuffle_partitions(df.sparkSession)
    keyed_df = df.withColumn(
        "point", coalesce(col("doc_id").cast("double"), lit(-(2.0**64)))
    )
    bounds = keyed_df.approxQuantile(
        "point", [i / n_ranges for i in range(1, n_ranges)], 0.05 / n_ranges
    )
    splits = [-np.inf, *sorted(set(bounds) or [0.0]), np.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="point", outputCol="range")
    bucketed_df = bucketizer.transform(keyed_df).withColumn(
        "range", col("range").cast("int")
    )

    counts = dict(bucketed_df.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (counts.get(range_id, 0) for range_id in range(len(splits))), initial=0
        )
    )
    offsets_col = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")
    local_row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("doc_id", "text")
    )
    row_number = (offsets_col[col("range")] + local_row_number - 1).alias("row_number")
    return (
        bucketed_df.repartitionById(n_ranges, "range").select(*df.columns, row_number),
        offsets[-1],
    )

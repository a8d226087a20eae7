"""Tests that the shard shuffle is an invertible permutation determined only by the seed and the input rows."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from dockmart.llm.jobs import shuffled_shards
from dockmart.llm.permutation import FeistelPermutation
from dockmart.llm.sharding import assign_shards, row_numbers_at, write_shards
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, create_docs_df
from tests.support import assert_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_invertible_for_each_size(size: int) -> None:
    permutation = FeistelPermutation(size, seed=-5)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutation_supports_random_access_in_large_domain() -> None:
    permutation = FeistelPermutation(10**15, seed=1)
    indices = [0, 1, 10**15 - 1]
    assert permutation.backward(permutation.forward(indices)).tolist() == indices
    for invalid_index in (-1, 10**15):
        with pytest.raises(ValueError, match="must lie between"):
            permutation.forward([invalid_index])


def test_positions_are_uncorrelated_with_index_adjacent_position_and_other_seed() -> (
    None
):
    indices = np.arange(20_000)
    positions, other_seed_positions = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [positions, indices, np.roll(positions, 1), other_seed_positions]
    )[0, 1:]
    assert np.abs(correlations).max() < 0.03


@pytest.mark.parametrize("partitions", [1, 5])
def test_edge_case_rows_get_expected_shard_and_slot(
    spark: SparkSession, partitions: int
) -> None:
    docs = [*EDGE_CASE_DOCS, *(Doc(2**62 + i, "close ids") for i in range(100))]
    sorted_docs = sorted(
        docs, key=lambda doc: (doc.doc_id is not None, doc.doc_id or 0, doc.text or "")
    )
    expected = [
        (
            sorted_docs[row_number].doc_id,
            sorted_docs[row_number].text or "",
            row_number,
            shard,
            slot,
        )
        for shard in range(4)
        for slot, row_number in enumerate(
            row_numbers_at(shard, range(len(docs[shard::4])), len(docs), 4, 7).tolist()
        )
    ]
    sharded_df = assign_shards(
        create_docs_df(spark, docs, partitions), shards=4, seed=7
    )
    assert_rows(sharded_df, "doc_id text row_number shard slot", *expected)


def test_slot_can_be_located_in_shard_files_without_index(
    spark: SparkSession, tmp_path: Path
) -> None:
    sharded_df = assign_shards(
        create_docs_df(spark, [Doc(i, f"text {i}") for i in range(50)]), shards=3
    )
    write_shards(sharded_df, f"{tmp_path}/shards", file_rows=5)
    for slot, row_number in enumerate(
        row_numbers_at(2, range(16), n_rows=50, shards=3)
    ):
        [file] = tmp_path.glob(f"shards/shard=2/part={slot // 5}/*.parquet")
        assert pq.read_table(file)["text"][slot % 5].as_py() == f"text {row_number}"


def test_empty_input_returns_no_rows_and_zero_shards_is_rejected(
    spark: SparkSession,
) -> None:
    assert assign_shards(create_docs_df(spark, []), shards=3).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(create_docs_df(spark, []), shards=0)


def test_job_produces_sixteen_balanced_shards(
    spark: SparkSession, sample: str, sample_docs: list[Doc]
) -> None:
    sharded_df = shuffled_shards(spark, sample)
    encoded = [(doc.doc_id, doc.text.encode()) for doc in sample_docs]
    assert_rows(
        sharded_df,
        "doc_id size text_crc32",
        *((n, len(text) + 1, zlib.crc32(text)) for n, text in encoded),
    )
    assignments = Counter((row.slot, row.shard) for row in sharded_df.collect())
    assert assignments == Counter(
        divmod(position, 16) for position in range(len(sample_docs))
    )

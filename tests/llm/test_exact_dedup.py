"""Tests that cuckoo filters have no false negatives and deduplication stays exact across inserts and deletes."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from dockmart.llm.cuckoo import CuckooFilter
from dockmart.llm.exact_dedup import DigestIndex
from dockmart.llm.jobs import exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_equals_statement,
    collect_docs,
    create_docs_df,
)
from tests.support import assert_rows, assert_same_rows

DEDUP_RESULT_COLUMNS = "doc_id keep_id group_size kept"


@pytest.fixture
def index(spark: SparkSession, tmp_path: Path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path), buckets=2)


def make_numbered_docs(numbers: range, first_id: int = 0) -> list[Doc]:
    return [Doc(first_id + number, f"text {number}") for number in numbers]


def assert_filters_match_live_keys(index: DigestIndex) -> None:
    entries = index.entries().collect()
    for bucket, fingerprints in index.filters().collect():
        cuckoo = CuckooFilter(fingerprints)
        keys = np.array([row.key for row in entries if row.bucket == bucket], int)
        assert len(cuckoo) == len(keys) and cuckoo.contains(keys).all()


def test_nearly_full_filter_has_no_false_negatives_and_few_false_positives() -> None:
    keys = np.arange(60_000)
    absent_keys = np.arange(-1_000_000, 0)
    cuckoo = CuckooFilter(bytes(2**17))
    assert all(cuckoo.insert(batch) for batch in np.array_split(keys, 7))
    assert (
        len(cuckoo) == len(keys)
        and CuckooFilter(cuckoo.to_bytes()).contains(keys).all()
    )
    assert 0 < cuckoo.contains(absent_keys).mean() < 2e-4

    cuckoo.delete(keys[::2])
    assert len(cuckoo) == len(keys) // 2 and cuckoo.contains(keys[1::2]).all()
    assert cuckoo.contains(keys[::2]).mean() < 1e-3


def test_overflow_leaves_filter_unchanged_and_resize_adds_capacity() -> None:
    cuckoo = CuckooFilter()
    assert cuckoo.insert(np.arange(100))
    before = cuckoo.to_bytes()
    assert not cuckoo.insert(np.arange(100, 1000)) and not cuckoo.insert(
        np.full(9, 5000)
    )
    assert cuckoo.to_bytes() == before
    assert cuckoo.resized(np.arange(1000)).contains(np.arange(1000)).all()
    with pytest.raises(ValueError, match="only 8 times"):
        cuckoo.resized(np.full(9, 5000))


def test_hits_include_duplicate_keys_within_batch() -> None:
    cuckoo = CuckooFilter()
    cuckoo.insert(np.array([1]))
    assert cuckoo.hits(np.array([1, 2, 3, 2])).tolist() == [True, False, False, True]


def test_edge_case_rows_deduplicate_to_one_per_text(
    spark: SparkSession, index: DigestIndex
) -> None:
    docs = [
        *EDGE_CASE_DOCS,
        Doc(None, "no id"),
        Doc(None, "no id"),
        Doc(8, "One"),
        Doc(9, "one "),
        Doc(0, "one"),
    ]
    expected, kept_docs = [], []
    for text in {doc.text or "" for doc in docs}:
        group = [doc for doc in docs if (doc.text or "") == text]
        group.sort(
            key=lambda doc: (doc.doc_id is not None, doc.doc_id or 0), reverse=True
        )
        digest = sha256(text.encode()).hexdigest()
        expected += [
            (doc.doc_id, group[0].doc_id, len(group), rank == 0, digest)
            for rank, doc in enumerate(group)
        ]
        kept_docs.append(group[0])
    assert_same_rows(index.verdicts(create_docs_df(spark, docs)).collect(), expected)
    assert collect_docs(index.keep(create_docs_df(spark, docs))) == Counter(kept_docs)


def test_key_collisions_do_not_merge_distinct_texts(
    spark: SparkSession, index: DigestIndex, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr(
        "dockmart.llm.exact_dedup._keyed", lambda df: df.withColumn("key", lit(2**40))
    )
    result_df = index.verdicts(
        create_docs_df(spark, [Doc(1, "a"), Doc(2, "b"), Doc(3, "a")])
    )
    assert_rows(
        result_df,
        DEDUP_RESULT_COLUMNS,
        (1, 3, 2, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
    )


def test_dedup_is_exact_with_multi_batch_buckets_and_skewed_group(
    spark: SparkSession, index: DigestIndex
) -> None:
    id_col = col("id")
    text = when(id_col % 3 == 0, -1).otherwise(id_col % 270_000).cast("string")
    result_df = index.verdicts(
        spark.range(0, 300_000, 1, 4).select(id_col.alias("doc_id"), text.alias("text"))
    )
    counts_df = result_df.groupBy("group_size").agg(
        count("*").alias("rows"), count_if("kept").alias("kept")
    )
    assert_rows(
        counts_df,
        "group_size rows kept",
        (100_000, 100_000, 1),
        (2, 40_000, 20_000),
        (1, 160_000, 160_000),
    )


def test_index_stays_consistent_across_inserts_overflows_and_deletes(
    spark: SparkSession, index: DigestIndex, tmp_path: Path
) -> None:
    first_df = index.insert(create_docs_df(spark, make_numbered_docs(range(50))))
    [initial_filter_size] = {len(row.fingerprints) for row in index.filters().collect()}
    second_df = index.insert(
        create_docs_df(spark, make_numbered_docs(range(40, 2000), first_id=10_000) * 2)
    )
    assert (first_df.count(), second_df.count()) == (50, 1950)
    assert (
        min(len(row.fingerprints) for row in index.filters().collect())
        > initial_filter_size
    )
    assert_filters_match_live_keys(index)

    index = DigestIndex(spark, str(tmp_path), buckets=99)
    deletes_df = first_df.filter("doc_id < 2").select("text_sha256")
    index.delete(
        deletes_df.union(deletes_df).union(
            spark.createDataFrame([("unknown",), (None,)], deletes_df.schema)
        )
    )
    assert index.buckets == 2 and index.entries().count() == 1998
    assert_filters_match_live_keys(index)

    new_df = create_docs_df(
        spark,
        [
            Doc(70_001, "text 1"),
            Doc(70_002, "text 2"),
            Doc(3, "text 3"),
            Doc(70_004, "new"),
        ],
    )
    expected = [
        (70_001, 70_001, 1, True),
        (70_002, 2, 2, False),
        (3, 3, 2, False),
        (70_004, 70_004, 1, True),
    ]
    assert_rows(index.verdicts(new_df), DEDUP_RESULT_COLUMNS, *expected)
    assert_rows(index.insert(new_df), "doc_id", (70_001,), (70_004,))
    assert not collect_docs(index.keep(new_df))


def test_conflicting_write_leaves_index_unchanged(
    spark: SparkSession, index: DigestIndex, tmp_path: Path
) -> None:
    stale_index = DigestIndex(spark, str(tmp_path), buckets=2)
    index.insert(create_docs_df(spark, make_numbered_docs(range(2))))
    with pytest.raises(FileExistsError):
        stale_index.insert(create_docs_df(spark, make_numbered_docs(range(5))))
    assert_rows(DigestIndex(spark, str(tmp_path)).entries(), "doc_id", (0,), (1,))


def test_empty_input_returns_no_rows(spark: SparkSession, index: DigestIndex) -> None:
    empty_df = create_docs_df(spark, [])
    index.delete(index.insert(empty_df))
    assert index.verdicts(empty_df).isEmpty() and not collect_docs(index.keep(empty_df))


def test_job_matches_reference_sql(spark: SparkSession, sample: str) -> None:
    assert_equals_statement(exact_duplicates(spark, sample), "exact_duplicates", sample)

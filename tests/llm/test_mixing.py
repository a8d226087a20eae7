"""Tests for source mixing: target allocation, optimal sampling rates, and rounding rates to copy counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, Row, SparkSession

from dockmart.llm.jobs import balanced_mix, plan_weighted_mix
from dockmart.llm.mixing import Mix, capped_targets, document_sizes
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    collect_docs,
    create_docs_df,
    split_words,
)
from tests.support import assert_rows

WEIGHTS = {"hot": 2, "even": 3, "scarce": 4, "capped": 9, None: 1, "off": 0}


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Compute targets by capping them and redistributing the excess until none exceeds its cap."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            over_cap := [
                source
                for source in uncapped
                if size_per_weight * weights[source] > 3 * sizes[source]
            ]
        ):
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= {source: 3 * sizes[source] for source in over_cap}
    return capped


@pytest.fixture(scope="module")
def sizes(spark: SparkSession) -> DataFrame:
    rng = Random(1)
    counts = {
        "hot": 4000,
        "even": 1500,
        "scarce": 1000,
        "capped": 50,
        None: 700,
        "off": 100,
        "unnamed": 100,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, int(rng.lognormvariate(4, 1.2)))
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id long, source string, size long").cache()


def group_by_source(copies_df: DataFrame) -> dict[str | None, list[Row]]:
    rows_by_source = defaultdict(list)
    for row in copies_df.filter("size > 0").orderBy("doc_id").collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


@pytest.fixture(scope="module")
def mixed(sizes: DataFrame) -> dict[str | None, list[Row]]:
    return group_by_source(Mix().fit(sizes, WEIGHTS).copies(sizes))


@settings(database=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 9)), max_size=12))
def test_capped_targets_match_iterative_reference(
    sources: list[tuple[int, int]],
) -> None:
    sizes, weights = (
        {source_id: source[field] for source_id, source in enumerate(sources)}
        for field in range(2)
    )
    assert capped_targets(sizes, weights, sum(sizes.values()), 3) == pytest.approx(
        reference_targets(sizes, weights), abs=1e-6
    )


def test_rates_are_exponential_in_size_and_meet_targets(mixed: dict) -> None:
    """Check the optimality conditions for minimizing relative entropy (KL divergence)."""
    for source in ("hot", "even", "scarce", None):
        rows = mixed[source]
        tilt = (
            math.log((shortest := min(rows, key=lambda row: row.size)).rate)
            / shortest.size
        )
        expected_rates = [math.exp(min(tilt * row.size, math.log(3))) for row in rows]
        assert [row.rate for row in rows] == pytest.approx(expected_rates)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-6
        )
    copies = {
        source: {row.copies for row in mixed[source]}
        for source in ("capped", "off", "unnamed")
    }
    assert copies == {"capped": {3}, "off": {0}, "unnamed": {0}}


def test_rounding_is_unbiased_and_meets_targets(mixed: dict) -> None:
    for rows in mixed.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=2e-4
        )
    fractions, rounded_up = np.array(
        [(row.rate % 1, row.copies > row.rate) for row in sum(mixed.values(), [])]
    ).T
    for bin_mask in (
        fractions < 0.3,
        (fractions >= 0.3) & (fractions < 0.7),
        fractions >= 0.7,
    ):
        assert rounded_up[bin_mask].mean() == pytest.approx(
            fractions[bin_mask].mean(), abs=0.04
        )


def test_mix_depends_on_seed_but_not_partitioning(
    sizes: DataFrame, mixed: dict
) -> None:
    assert (
        group_by_source(Mix().fit(sizes.repartition(7), WEIGHTS).copies(sizes)) == mixed
    )
    assert group_by_source(Mix(seed=1).fit(sizes, WEIGHTS).copies(sizes)) != mixed


def test_zero_length_power_gives_uniform_rate_per_source(sizes: DataFrame) -> None:
    rows_by_source = group_by_source(
        Mix(length_power=0).fit(sizes, {"hot": 1, "scarce": 1}, share=0.5).copies(sizes)
    )
    word_counts = {
        source: rows_by_source[source][0].source_size for source in ("hot", "scarce")
    }
    for source, size in word_counts.items():
        [rate] = {row.rate for row in rows_by_source[source]}
        assert rate == pytest.approx(sum(word_counts.values()) / 4 / size)


def test_edge_case_rows_are_replicated_according_to_plan(spark: SparkSession) -> None:
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS)
    sizes = document_sizes(docs_df)
    assert_rows(
        sizes,
        "doc_id size",
        *((doc.doc_id, len(split_words(doc.text))) for doc in EDGE_CASE_DOCS),
    )
    non_empty = Counter(doc for doc in EDGE_CASE_DOCS if split_words(doc.text))
    assert (
        collect_docs(Mix().fit(sizes, {"web": 1, None: 1}, share=3).apply(docs_df))
        == non_empty + non_empty + non_empty
    )
    web_docs = Counter(
        {doc: count for doc, count in non_empty.items() if doc.source == "web"}
    )
    assert (
        collect_docs(Mix().fit(sizes, {"web": 1, "absent": 5}).apply(docs_df))
        == web_docs
    )


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(
    spark: SparkSession,
) -> None:
    sources = ["B", "a", "é", "～", "😀", None]
    docs = [
        Doc(doc_id, "w " * 8, source=source)
        for doc_id, source in enumerate(sources * 10)
    ]
    sizes = document_sizes(create_docs_df(spark, [*docs, Doc(99, "", source="Z")]))
    targets_df = (
        plan_weighted_mix(sizes).copies(sizes).select("source", "target").distinct()
    )
    weights = dict(zip(sources, (5, 1, 5, 2, 1, 5)), Z=0)
    assert_rows(
        targets_df,
        "source target",
        *((source, 480 * weight / 19) for source, weight in weights.items()),
    )


def test_empty_input_returns_no_rows(spark: SparkSession) -> None:
    assert not collect_docs(
        plan_weighted_mix(document_sizes(create_docs_df(spark, []))).apply(
            create_docs_df(spark, [])
        )
    )


def test_job_meets_source_targets_within_tolerance(
    spark: SparkSession, sample: str, sample_docs: list[Doc]
) -> None:
    word_counts = Counter()
    sampled_word_counts = Counter()
    for doc in sample_docs:
        word_counts[doc.source] += len(split_words(doc.text))
    targets = reference_targets(
        word_counts, dict(zip(sorted(word_counts), cycle((5, 2, 1))))
    )
    for row, doc in zip(
        sorted(balanced_mix(spark, sample).collect()), sample_docs, strict=True
    ):
        assert (row.size, row.source_size) == (
            len(split_words(doc.text)),
            word_counts[doc.source],
        )
        assert (
            row.target == pytest.approx(targets[doc.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_word_counts[doc.source] += row.taken
    assert dict(sampled_word_counts) == pytest.approx(targets, rel=0.02)

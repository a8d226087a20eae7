"""Tests for the boosted-tree quality model: nonlinear fitting, flattened tree traversal and held-out accuracy."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, when

from dockmart.llm.boosted_trees import BoostingParams, Forest
from dockmart.llm.jobs import boosted_quality_scores, read_table
from dockmart.llm.quality_model import (
    STATISTICS,
    document_statistics,
    fit_quality_model,
    quality_scores,
)
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, create_docs_df, generate_text
from tests.support import assert_rows, assert_same_rows

LABELS = "doc_id long, quality int"


@pytest.fixture(scope="module")
def ring() -> tuple[np.ndarray, np.ndarray, Forest]:
    """Return held-out points, their labels (1 if inside a circle), and a forest trained on the other 3000 points."""
    points = np.random.default_rng(1).normal(size=(4000, 3))
    labels = (np.hypot(points[:, 0], points[:, 2]) < 1.2).astype(float)
    return (
        points[3000:],
        labels[3000:],
        BoostingParams().fit(points[:3000], labels[:3000]),
    )


def test_forest_learns_nonlinear_decision_boundary(ring: tuple) -> None:
    points, labels, forest = ring
    assert np.mean((forest.probabilities(points) > 0.5) == labels) > 0.96


def test_flat_traversal_matches_per_tree_traversal(ring: tuple) -> None:
    points, _, forest = ring

    def predict_reference(point: np.ndarray) -> float:
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.feature, forest.threshold, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + math.exp(-margin))

    deserialized = Forest.from_json(forest.to_json())
    assert deserialized.probabilities(points[:100]) == pytest.approx(
        list(map(predict_reference, points[:100]))
    )


def test_single_stump_uses_best_split_and_newton_step() -> None:
    rows = np.array([[value % 2, value] for value in range(8)], float)
    stump = BoostingParams(trees=1, depth=1, learning_rate=1, l2=1, min_weight=0).fit(
        rows, (rows[:, 1] > 3).astype(float)
    )
    assert stump.feature.tolist() == [[1]] and 3 <= stump.threshold[0, 0] < 4
    assert stump.leaves.tolist() == [[-1, 1]]


def test_document_statistics_match_hand_computed_values(spark: SparkSession) -> None:
    rows = sorted(
        document_statistics(
            create_docs_df(
                spark, [Doc(1, "Go go go\nGo go go\n#été 12!"), Doc(2, None)]
            )
        ).collect()
    )
    byte_counts = {
        "capitals": 2,
        "small_letters": 11,
        "digits": 2,
        "white_space": 7,
        "stops": 0,
    }
    byte_counts |= {"exclamations": 1, "symbols": 1, "non_ascii": 4}
    word_counts = {
        "word_length": 19,
        "short_words": 7,
        "distinct_words": 4,
        "top_word": 4,
    }
    word_counts |= {"stutters": 2, "distinct_pairs": 5}
    expected = {name: count / 28 for name, count in byte_counts.items()} | {
        name: n / 8 for name, n in word_counts.items()
    }
    expected |= {"n_words": 8, "line_length": 28 / 3, "distinct_lines": 2 / 3}
    assert dict(zip(STATISTICS, rows[0].statistics)) == pytest.approx(expected)
    assert rows[1].statistics == [0] * len(STATISTICS)


def test_scores_every_row_with_edge_case_docs_and_labels(spark: SparkSession) -> None:
    docs = [
        *EDGE_CASE_DOCS,
        *(
            Doc(n, generate_text(n).upper() if n % 2 else generate_text(n))
            for n in range(10, 90)
        ),
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(10, 80)] + [
        (None, 1),
        (4, None),
        (999, 0),
        (1, 0),
        (1, 1),
    ]
    stats_df = document_statistics(create_docs_df(spark, docs))
    scores_df = quality_scores(
        stats_df, fit_quality_model(stats_df, spark.createDataFrame(labels, LABELS))
    )
    assert_rows(
        scores_df.filter("score BETWEEN 0 AND 1"),
        "doc_id",
        *((doc.doc_id,) for doc in docs),
    )
    held_out = scores_df.filter("doc_id BETWEEN 80 AND 89").collect()
    assert all(round(row.score) == 1 - row.doc_id % 2 for row in held_out)


def test_model_trained_on_empty_input_scores_one_half(spark: SparkSession) -> None:
    empty_df = document_statistics(create_docs_df(spark, []))
    model = fit_quality_model(empty_df, spark.createDataFrame([], LABELS))
    assert quality_scores(empty_df, model).isEmpty()
    assert_rows(
        quality_scores(
            document_statistics(create_docs_df(spark, EDGE_CASE_DOCS[:1])), model
        ),
        "score",
        (0.5,),
    )


def test_training_sample_is_capped_at_max_rows(spark: SparkSession) -> None:
    stats_df = document_statistics(
        create_docs_df(spark, [Doc(doc_id, "word") for doc_id in range(500)])
    )
    model = fit_quality_model(
        stats_df, stats_df.select("doc_id", lit(1).alias("quality")), max_rows=49
    )
    assert model.bias == pytest.approx(math.log(49 + 1))


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark: SparkSession, sample: str, sample_labels: dict[int, int], tmp_path: Path
) -> None:
    scores = boosted_quality_scores(spark, sample).collect()
    held_out = [row for row in scores if row.held_out and row.doc_id in sample_labels]
    assert len(held_out) > 50
    assert (
        np.mean([row.predicted == sample_labels[row.doc_id] for row in held_out])
        >= 0.95
    )

    quality = col("quality")
    flipped = when(
        col("doc_id").isin([row.doc_id for row in held_out]), 1 - quality
    ).otherwise(quality)
    read_table(spark, sample, "labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, sample).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(boosted_quality_scores(spark, str(tmp_path)).collect(), scores)

"""End-to-end tests that each pipeline stage feeds the next, using synthetic, edge-case and empty corpora."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import SparkSession

from corpus_pipeline import STAGES, run
from dockmart.llm.vocabulary import Vocabulary
from dockmart.storage.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    collect_docs,
    create_docs_df,
    reference_token_ids,
    generate_text,
    split_words,
)


def test_each_stage_drops_expected_documents(
    spark: SparkSession, vocabulary: Vocabulary
) -> None:
    clean = [
        Doc(doc_id, generate_text(doc_id), source="a" if doc_id % 3 == 0 else "b")
        for doc_id in range(100, 400)
    ]
    low_quality = [
        Doc(1, "too short"),
        Doc(2, generate_text(2).replace(" ", " | ")),
        Doc(3, None),
    ]
    duplicates = [Doc(4, generate_text(100)), clean[1]]
    near_duplicates = [Doc(500, f"{generate_text(102)} and more")]

    df = create_docs_df(spark, clean + low_quality + duplicates + near_duplicates)
    stage_outputs = {}
    for name, stage in STAGES:
        df = stage_outputs[name] = materialize(stage(spark, df, "unused"), name)
    assert collect_docs(stage_outputs["quality_rules"]) == Counter(
        clean + duplicates + near_duplicates
    )
    assert collect_docs(stage_outputs["exact_dedup"]) == Counter(
        clean + near_duplicates
    )
    assert collect_docs(stage_outputs["near_dedup"]) == Counter(clean)

    mixed = collect_docs(stage_outputs["mixing"])
    word_counts = Counter()
    packed_lengths = Counter()
    for doc in mixed.elements():
        word_counts[doc.source] += len(split_words(doc.text))
    assert set(mixed) < set(clean) and max(mixed.values()) == 3
    assert (
        abs(word_counts["a"] - 36_000 * 5 / 7) <= 60
        and abs(word_counts["b"] - 36_000 * 2 / 7) <= 60
    )

    for segment in stage_outputs["packing"].collect():
        packed_lengths[segment.doc_id] += segment.length
    assert packed_lengths == {
        doc.doc_id: count * len(reference_token_ids(vocabulary, doc.text))
        for doc, count in mixed.items()
    }


def test_pipeline_handles_edge_case_rows(spark: SparkSession, tmp_path: Path) -> None:
    create_docs_df(spark, EDGE_CASE_DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        {2, 2**63 - 1}
        <= {segment.doc_id for segment in run(spark, str(tmp_path)).collect()}
        <= {None, 1, 2, 2**63 - 1}
    )


def test_empty_input_returns_no_rows(spark: SparkSession, tmp_path: Path) -> None:
    create_docs_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).isEmpty()

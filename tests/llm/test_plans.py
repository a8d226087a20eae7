"""Query plan tests: filters shuffle full rows at most once, and those using Spark built-ins run no Python UDFs."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from corpus_pipeline import apply_quality_rules, drop_near_copies, mix_sources
from dockmart.llm.jobs import read_table
from tests.support import sample_folder


@pytest.mark.parametrize(
    ("stage", "shuffles"),
    [(apply_quality_rules, 1), (drop_near_copies, 1), (mix_sources, 0)],
)
def test_stage_avoids_unnecessary_full_row_shuffles(
    spark: SparkSession, capsys: pytest.CaptureFixture, stage: Callable, shuffles: int
) -> None:
    source_dir = sample_folder("sf0.001")
    stage(spark, read_table(spark, source_dir), source_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput.*\b(?:row|text)#", plan)) == shuffles
    assert not re.search("Python|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)

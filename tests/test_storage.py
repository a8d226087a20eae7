"""Tests that table writes are atomic and avoid rewriting unchanged data."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when

from dockmart import Table
from dockmart.operators.merge import MergeRule
from dockmart.storage.control import ControlTable, LoadState
from dockmart.storage.layout import Field, Layout, LayoutDiff
from dockmart.storage.table import compact_table
from dockmart.storage.workspace import (
    materialize,
    make_iteration_materializer,
    get_shared_folder,
    staged,
)
from tests.support import assert_same_rows, count_rows_on_disk, settings

LAYOUT = Layout(
    (Field("id", "int"), Field("area"), Field("note", width=5)), partition_by=("area",)
)

# The `area` partition values contain characters that must be escaped in paths.
ROWS = [(1, "a b", "one"), (2, "a b", None), (3, "50%/=", "three"), (4, None, "four")]


def create_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(rows, LAYOUT.ddl)


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> Table:
    seeded_table = Table(spark, str(tmp_path / "my table"), LAYOUT)
    seeded_table.replace(create_df(spark, *ROWS))
    return seeded_table


def test_missing_table_reads_as_empty_but_cannot_be_opened(
    spark: SparkSession, tmp_path: Path
) -> None:
    df = Table(spark, str(tmp_path), LAYOUT).read()
    assert (df.dtypes, df.count()) == (
        [("id", "int"), ("area", "string"), ("note", "string")],
        0,
    )
    with pytest.raises(FileNotFoundError):
        Table.open(spark, str(tmp_path))


def test_copied_table_opens_with_same_layout(
    spark: SparkSession, table: Table, tmp_path: Path
) -> None:
    copied_table = Table.open(spark, shutil.copytree(table.path, tmp_path / "copy"))
    assert copied_table.layout == LAYOUT
    assert_same_rows(copied_table.read().collect(), ROWS)
    assert all("/copy/" in path for path in copied_table.read().inputFiles())


def test_create_if_missing_preserves_existing_rows(table: Table) -> None:
    table.create_if_missing()
    assert_same_rows(table.read().collect(), ROWS)


def test_reads_have_snapshot_isolation(spark: SparkSession, table: Table) -> None:
    snapshot_df = table.read()
    table.replace(create_df(spark, (9, "z", "new")))
    assert_same_rows(snapshot_df.collect(), ROWS)
    assert_same_rows(table.read().collect(), [(9, "z", "new")])


def test_failed_write_leaves_table_unchanged(spark: SparkSession, table: Table) -> None:
    error_expr = when(col("id") == 4, raise_error("disk full")).cast("string")
    failing_df = create_df(spark, *ROWS).withColumn("note", error_expr)
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace(failing_df)
    assert_same_rows(table.read().collect(), ROWS)


def test_replace_rejects_missing_columns(spark: SparkSession, table: Table) -> None:
    with pytest.raises(ValueError, match=r"lack the columns \['note'\]"):
        table.replace(create_df(spark, *ROWS).drop("note"))


def test_upsert_writes_only_changed_rows(spark: SparkSession, table: Table) -> None:
    table.upsert(
        create_df(spark, (3, "50%/=", None), (5, "new", "five")),
        MergeRule(["id"]),
        run=7,
    )
    version = table.version()
    assert_same_rows(
        table.read().collect(),
        [*ROWS[:2], (3, "50%/=", None), ROWS[3], (5, "new", "five")],
    )
    assert count_rows_on_disk(table) == len(ROWS) + 2
    assert (version.matched_rows, version.notes) == (1, {"run": 7})


def test_upsert_writes_changes_in_single_pass(
    spark: SparkSession,
    table: Table,
    monkeypatch: pytest.MonkeyPatch,
    capsys: pytest.CaptureFixture,
) -> None:
    write_rows = table.write_rows
    monkeypatch.setattr(table, "write_rows", lambda df: df.explain() or write_rows(df))
    table.upsert(
        create_df(spark, (1, "new", "changed"), (5, "new", "five")),
        MergeRule(["id"], keep=["area"]),
    )
    plan = capsys.readouterr().out
    assert plan.count("Join ") == 1 and "Union" not in plan
    assert_same_rows(
        table.read().collect(), [(1, "a b", "changed"), *ROWS[1:], (5, "new", "five")]
    )


def test_replace_where_ignores_rows_with_false_or_null_predicate(
    spark: SparkSession, table: Table
) -> None:
    table.replace_where(
        col("area") == "a b", create_df(spark, (7, "a b", "new"), (8, "other", "stray"))
    )
    assert_same_rows(table.read().collect(), [(7, "a b", "new"), *ROWS[2:]])


def test_replace_keys_allows_zero_or_multiple_rows_per_key(
    spark: SparkSession, table: Table
) -> None:
    keys_df = spark.createDataFrame([(1,), (1,), (3,)], "id int")
    table.replace_keys(keys_df, create_df(spark, (1, "x", "a"), (1, "y", "b")))
    assert_same_rows(
        table.read().collect(), [(1, "x", "a"), (1, "y", "b"), ROWS[1], ROWS[3]]
    )


def test_retried_batch_overwrites_earlier_attempts(
    spark: SparkSession, table: Table
) -> None:
    table.append(create_df(spark, (5, "x", "kept")), batch=1)
    for attempt_df in (
        create_df(spark, (6, "x", "first")),
        None,
        create_df(spark, (6, "x", "third")),
    ):
        table.append(attempt_df, batch=2)
    assert_same_rows(
        table.read().collect(), [*ROWS, (5, "x", "kept"), (6, "x", "third")]
    )


def test_compaction_merges_files_and_keeps_batch_retry_idempotent(
    spark: SparkSession, tmp_path: Path
) -> None:
    table = Table(spark, str(tmp_path), LAYOUT)
    for batch in range(1, 6):
        table.append(create_df(spark, (batch, "x", None)), batch)
    assert len(table.version().writes) == 5
    table.compact()
    table.append(create_df(spark, (5, "x", None)), 5)
    assert sorted(row["id"] for row in table.read().collect()) == [1, 2, 3, 4, 5]
    assert len(table.read().inputFiles()) == 2


def test_compaction_drops_superseded_rows_and_preserves_commit_metadata(
    spark: SparkSession, table: Table
) -> None:
    for run in (1, 2):
        table.upsert(
            create_df(spark, (1, "a b", f"run {run}")),
            MergeRule(["id", "area"]),
            run=run,
        )
    assert_same_rows(
        compact_table(spark, table.path).collect(), [(1, "a b", "run 2"), *ROWS[1:]]
    )
    assert (table.version().retired, table.version().notes) == ([], {"run": 2})


def test_upsert_prunes_partitions_when_key_includes_partition_column(
    spark: SparkSession, table: Table
) -> None:
    # Corrupt this partition so that the upsert fails if it reads it.
    for file in Path(table.path).glob("data/*/area=a b/*.parquet"):
        file.write_bytes(b"unreadable")
    updates_df = create_df(spark, (3, "50%/=", "new"), (4, None, "new"))
    table.upsert(updates_df, MergeRule(["id", "area"], nulls_match=True))
    assert table.version().matched_rows == 2


def test_latest_version_is_returned_after_each_commit(
    spark: SparkSession, tmp_path: Path
) -> None:
    table = Table(spark, str(tmp_path), LAYOUT)
    for batch in range(1, 20):
        table.append(None, batch=batch)
        assert table.version().number == batch


def test_rewrite_fails_on_concurrent_commit(spark: SparkSession, table: Table) -> None:
    def commit_conflicting_write(df: DataFrame) -> DataFrame:
        table.replace(create_df(spark, (9, "z", "fast")))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(commit_conflicting_write)
    assert_same_rows(table.read().collect(), [(9, "z", "fast")])


def test_control_table_supports_concurrent_watermark_updates(
    spark: SparkSession, tmp_path: Path
) -> None:
    control = ControlTable(spark, str(tmp_path))
    assert control.state("load 1") == LoadState(datetime(1900, 1, 1), 0)
    control.record("load 1", LoadState())
    states = {
        f"load {day}": LoadState(datetime(2025, 8, day, 0, 0, 0, 123456), day)
        for day in range(1, 5)
    }
    with ThreadPoolExecutor(len(states)) as pool:
        list(pool.map(control.record, states, states.values()))
    assert {name: control.state(name) for name in states} == states
    assert control.table.read().count() == len(states)


def test_conform_reorders_casts_and_adds_columns_without_truncating(
    spark: SparkSession,
) -> None:
    df = spark.createDataFrame(
        [("far too long", "7", True)], "note string, id string, extra boolean"
    )
    assert LAYOUT.gaps(df) == LayoutDiff(dropped=["extra"], unfilled=["area"])
    assert LAYOUT.conform(df).first().asDict() == {
        "id": 7,
        "area": None,
        "note": "far too long",
    }


def test_materialization_uses_checkpoint_dir_and_cleans_up_only_staged_data(
    spark: SparkSession, tmp_path: Path
) -> None:
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialized_df = materialize(spark.range(3), "numbers")
        with pytest.raises(ZeroDivisionError), staged(spark.range(5)) as staged_df:
            assert len(list(tmp_path.glob("dockmart/*"))) == 2
            staged_df.count() / 0
    assert [
        folder.name.partition("-")[0] for folder in tmp_path.glob("dockmart/*")
    ] == ["numbers"]
    assert materialized_df.count() == 3


def test_iteration_materializer_retains_only_latest_output(spark: SparkSession) -> None:
    materialize_iteration = make_iteration_materializer(spark, "doubling")
    df = spark.range(1, 2)
    files = []
    for _ in range(3):
        df = materialize_iteration(df.withColumn("id", col("id") * 2))
        files.append(Path(urlparse(df.inputFiles()[0]).path))
    assert df.first()["id"] == 8
    assert [file.exists() for file in files] == [False, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster() -> None:
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)

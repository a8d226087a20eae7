"""Tests for reading replicas, CSV extracts and tables ingested from another database."""

from __future__ import annotations
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from dockmart import Replica, Table
from dockmart.sources.extracts import (
    IncompleteExtractError,
    ingest_extract,
    write_extract,
)
from dockmart.sources.schemas import SCHEMAS
from dockmart.storage.layout import Field, Layout
from tests.odd_tables import DST_GAP_TIME
from tests.support import TablesFactory, assert_rows, assert_same_rows
from tests.warehouse import at, code_list_entry, header, line, order_line, shipment

EXTRACT_LAYOUT = Layout(
    (Field("code"), Field("qty", "bigint"), Field("changed", "timestamp_ntz"))
)


def write_raw_extract(folder: Path, text: str) -> str:
    (folder / "extract").mkdir()
    (folder / "extract" / "part.csv").write_bytes(text.encode())
    return str(folder / "extract")


def test_declared_schemas_match_sample_tables(spark: SparkSession, sample: str) -> None:
    for table in SCHEMAS:
        sample_df = spark.read.parquet(f"{sample}/{table}.parquet")
        assert dict(Replica.of(spark, sample)[table].dtypes) == dict(sample_df.dtypes)


def test_replica_filters_by_ingestion_time_and_excludes_soft_deletes(
    spark: SparkSession, tables: TablesFactory
) -> None:
    lines = [
        line(1, 1, landed_ts=at(9)),
        line(2, 1, landed_ts=at(10)),
        line(3, 1, deleted_ts=at(2)),
    ]
    replica = Replica.of(
        spark, tables(prep_lines=lines, code_lists=[code_list_entry("VAS", "A", None)])
    )
    assert_rows(
        replica.landed_before(at(10), ["prep_lines"])["prep_lines"],
        "line_no",
        (1,),
        (3,),
    )
    assert_rows(replica.without_deleted()["prep_lines"], "line_no", (1,), (2,))
    assert replica.without_deleted()["code_lists"].count() == 1
    with pytest.raises(ValueError, match="not source tables"):
        replica.replacing(prep_line=replica["prep_lines"])


def test_catalog_tables_are_conformed_to_declared_schema(spark: SparkSession) -> None:
    spark.sql(
        "SELECT 'x' AS label, 1 AS extra, 'VAS' AS LIST_NAME, '007' AS code"
    ).createGlobalTempView("code_lists")
    try:
        row = Replica.in_catalog(spark, "global_temp")["code_lists"].first()
    finally:
        spark.catalog.dropGlobalTempView("code_lists")
    assert row.asDict() == {"code": "007", "list_name": "VAS", "label": "x"}


def test_extract_round_trip_preserves_values(
    spark: SparkSession, tmp_path: Path
) -> None:
    strings = [
        None,
        "",
        " ",
        " 007 ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
    ]
    strings += ["#1", "null", "δ📦"]
    timestamps = [
        None,
        DST_GAP_TIME,
        datetime(1, 1, 1),
        datetime(2025, 8, 1, 1, 2, 3, 456789),
    ]
    rows = [
        (text, None if ts is None else -(2**63), ts)
        for text in strings
        for ts in timestamps
    ] * 2
    write_extract(
        spark.createDataFrame(rows, EXTRACT_LAYOUT.ddl), str(tmp_path / "extract")
    )
    ingested_df = ingest_extract(
        spark, str(tmp_path / "extract"), EXTRACT_LAYOUT, str(tmp_path / "landed")
    )
    assert_same_rows(ingested_df.collect(), rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("line_breaks", "value"), [(True, "a\rb\nc\r\nd\r"), (False, "a,b")]
)
def test_ingest_accepts_lf_and_crlf_line_endings(
    spark: SparkSession, tmp_path: Path, ending: str, line_breaks: bool, value: str
) -> None:
    folder = write_raw_extract(
        tmp_path,
        ending.join(
            ["code,qty,changed", f'"{value}",1,', " x,2,2025-08-01 00:00:00", ""]
        ),
    )
    ingested_df = ingest_extract(
        spark,
        folder,
        EXTRACT_LAYOUT,
        f"{tmp_path}/landed",
        records=2,
        line_breaks=line_breaks,
    )
    assert_same_rows(ingested_df.collect(), [(value, 1, None), (" x", 2, at(1))])


def test_malformed_records_are_quarantined_with_raw_text(
    spark: SparkSession, tmp_path: Path
) -> None:
    # These records are intentionally malformed.
    bad_records = ["b;n/a;", "c;1.5;", "d;1;yesterday", "e;1", "f;1;;surplus"]
    folder = write_raw_extract(
        tmp_path, "\n".join(["code;qty;changed", "a;1;", *bad_records, ""])
    )
    target = f"{tmp_path}/landed"
    assert_rows(
        ingest_extract(spark, folder, EXTRACT_LAYOUT, target, records=6, sep=";"),
        "code qty",
        ("a", 1),
    )
    quarantined_rows = Table.open(spark, f"{target}/quarantine").read().collect()
    assert sorted(row["raw_text"] for row in quarantined_rows) == bad_records
    assert all(row["file"].endswith("part.csv") for row in quarantined_rows)


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        (
            "qty,code,changed\n1,2,\n3,4,\n",
            Py4JJavaError,
            "CSV header does not conform",
        ),
        (
            "code,qty,changed\na,1,\n",
            IncompleteExtractError,
            "1 good and 0 bad records, not 2",
        ),
    ],
    ids=["other header", "record missing"],
)
def test_invalid_extract_raises_without_writing_output(
    spark: SparkSession, tmp_path: Path, text: str, error: type[Exception], message: str
) -> None:
    with pytest.raises(error, match=message):
        ingest_extract(
            spark,
            write_raw_extract(tmp_path, text),
            EXTRACT_LAYOUT,
            str(tmp_path / "landed"),
            records=2,
        )
    assert not (tmp_path / "landed").exists()

"""Tests for running jobs, streams and SQL queries from the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dockmart import Table
from dockmart.cli import main
from dockmart.jobs import JOBS
from tests.support import TablesFactory, assert_rows, write_rows
from tests.warehouse import at, item, unit


def test_help_lists_every_job(capsys: pytest.CaptureFixture) -> None:
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("refresh tables", "required: --mart"),
        ("stock_fact tables --window 2025-08-01", "invalid change_window value"),
        (
            "daily_packing tables --days 2025-08-02..2025-08-01",
            "invalid day_range value",
        ),
        ("latest_barcode tables --site 001/100", "unrecognized arguments"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    capsys: pytest.CaptureFixture, arguments: str, complaint: str
) -> None:
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_missing_source_exits_with_error_message(tmp_path: Path) -> None:
    with pytest.raises(SystemExit, match="Path does not exist.*item_barcodes.parquet"):
        main(["latest_barcode", str(tmp_path)])


def test_options_are_passed_to_job(
    spark: SparkSession, tables: TablesFactory, tmp_path: Path
) -> None:
    units = [unit(1), unit(2, depot="002"), unit(3, depot="002", change_ts=at(13))]
    source = tables(stock_units=units, item_master=[item()])
    target = f"{tmp_path}/fact"
    output = f"{tmp_path}/rows"
    options = ["--site", "002/100/C", "--window", "2025-08-12T06:00..2025-08-13"]
    main(
        [
            "stock_fact",
            source,
            *options,
            "--target",
            target,
            "--output",
            output,
            "--format",
            "csv",
        ]
    )
    assert_rows(Table.open(spark, target).read(), "stock_id building", (2, "C"))
    assert_rows(spark.read.csv(output, header=True), "stock_id", ("2",))


def test_sql_joins_mart_tables_to_source_views(
    tables: TablesFactory, tmp_path: Path, capsys: pytest.CaptureFixture
) -> None:
    source = tables(
        stock_units=[unit(1, qty=1200), unit(2, qty=34)], item_master=[item()]
    )
    mart = str(tmp_path)
    main(["refresh", source, "--mart", mart, "--loads", "item_master_load"])
    query = "SELECT sum(qty) FROM stock JOIN item_master_load USING (sku) JOIN control USING (last_run)"
    main(["sql", query, "--source", source, "--mart", mart])
    assert "|1234" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(
    spark: SparkSession, empty: str, tmp_path: Path
) -> None:
    write_rows(
        tmp_path / "feed" / "stock_units" / "first.parquet",
        "stock_units",
        [unit(1), unit(2)],
    )
    main(
        [
            "stream",
            "stock_upsert",
            empty,
            "--feed",
            f"{tmp_path}/feed",
            "--target",
            f"{tmp_path}/stock",
        ]
    )
    assert_rows(Table.open(spark, f"{tmp_path}/stock").read(), "stock_id", (2,))

"""Tests for daily productivity metrics against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import SparkSession

from dockmart.plans.productivity.activities import (
    daily_packing,
    daily_put_away,
    daily_receiving,
)
from dockmart.plans.productivity.report import productivity_report
from dockmart.statements import load_statement
from tests.support import TablesFactory, assert_rows, assert_same_rows, run_duckdb_query
from tests.warehouse import at, header, item, movement, split, unit


def test_only_same_day_recounts_adjust_unloaded_quantity(
    spark: SparkSession, tables: TablesFactory
) -> None:
    recount = {"move_type": "220", "reason": "250", "sign": "-", "qty": 3}
    movements = [
        movement(1),
        movement(1),
        movement(2, **recount),
        movement(3, **recount, **split("moved", at(13))),
    ]
    receiving_df = daily_receiving(
        spark, tables(stock_movements=movements, item_master=[item(family="CAPO_A")])
    )
    assert_rows(
        receiving_df, "day unloading_goh flat_cartons", (date(2025, 8, 12), 7, 0)
    )


def test_put_away_counts_garments_per_movement_and_cartons_once(
    spark: SparkSession, tables: TablesFactory
) -> None:
    origins = [
        ("RECV", "GOH"),
        ("RECV", "GOH"),
        ("QC  ", "IN"),
        ("QC  ", "IN"),
        ("QC ", "IN"),
    ]
    movements = [
        movement(i, move_type="010", zone=zone, lane=lane)
        for i, (zone, lane) in enumerate(origins)
    ]
    source = tables(
        stock_movements=movements,
        stock_units=[unit(1), unit(2, quality="STD"), unit(3, stock_type="900")],
    )
    assert_rows(
        daily_put_away(spark, source), "put_away_goh cartons_a cartons_c", (8, 1, 0)
    )


def test_packing_excludes_cancelled_parcels_and_reversed_movements(
    spark: SparkSession, tables: TablesFactory
) -> None:
    cases = [
        ("kept", "P1", "+"),
        ("kept", "P2", "+"),
        ("undone", "P1", "+"),
        ("undone", "P1", "-"),
    ]
    packing_fields = {"move_type": "330", "stock_type": "200", "program": "HLLG65"}
    movements = [
        movement(i, sku=sku, parcel=parcel, support=parcel, sign=sign, **packing_fields)
        for i, (sku, parcel, sign) in enumerate(cases)
    ]
    source = tables(
        stock_movements=movements,
        prep_headers=[header(2, cancelled_parcels=["P2", None])],
    )
    assert_rows(daily_packing(spark, source), "sku net_qty", ("kept", 10))


def test_report_defaults_to_yesterday_with_zero_totals_for_empty_input(
    spark: SparkSession, empty: str
) -> None:
    start_date = date.today()
    [row] = productivity_report(spark, empty).collect()
    assert start_date <= row["day"] + timedelta(days=1) <= date.today()
    assert set(row[1:]) == {0, ""}


def test_single_day_report_matches_date_range_report(
    spark: SparkSession, sample: str
) -> None:
    actual = productivity_report(spark, sample, run_date=date(2025, 8, 13)).collect()
    expected = run_duckdb_query(
        sample,
        f"FROM ({load_statement('daily_productivity_report')}) WHERE day = '2025-08-12'",
    ).fetchall()
    assert_same_rows(actual, expected)
    assert actual[0]["shipped_parcels"] > 0

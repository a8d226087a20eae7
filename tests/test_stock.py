"""Tests for items, barcodes and stock against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from dockmart import DayRange
from dockmart.plans.items.barcodes import (
    PLACEHOLDER_EAN,
    barcode_item_groups,
    latest_barcode,
    latest_barcode_ties,
    unscannable_barcodes,
)
from dockmart.plans.items.fact import item_rows
from dockmart.plans.stock.fact import stock_positions, stock_rows
from dockmart.plans.stock.journal import (
    daily_stock_balance,
    stock_ledger_reconciliation,
)
from dockmart.plans.stock.reports import (
    sku_pick_classes,
    stock_ageing,
    stock_days_of_cover,
)
from dockmart.plans.stock.visibility import stock_visibility
from tests.support import TablesFactory, assert_rows
from tests.warehouse import (
    NOON,
    at,
    barcode,
    item,
    line,
    movement,
    receipt,
    shipment,
    split,
    unit,
)


def test_placeholder_ean_counts_in_ties_but_is_never_latest_barcode(
    spark: SparkSession, tables: TablesFactory
) -> None:
    history = [
        barcode("A", "9", at(1)),
        barcode("A", "1"),
        barcode("A", "1"),
        barcode("A", PLACEHOLDER_EAN),
    ]
    source = tables(item_barcodes=[*history, barcode("A", "8", at(20), id_type="UPC")])
    assert_rows(latest_barcode(spark, source), "barcode", ("1",))
    assert_rows(
        latest_barcode_ties(spark, source),
        "barcode tied",
        ("1", 2),
        (PLACEHOLDER_EAN, 2),
    )


def test_skus_are_grouped_transitively_ignoring_placeholder_ean(
    spark: SparkSession, tables: TablesFactory
) -> None:
    sku_eans = {
        "A": ["1"],
        "B": [" 1", "2"],
        "C": ["2", PLACEHOLDER_EAN],
        "D": ["3", PLACEHOLDER_EAN],
        "E": [" "],
    }
    groups_df = barcode_item_groups(
        spark,
        tables(
            item_barcodes=[
                barcode(sku, ean) for sku in sku_eans for ean in sku_eans[sku]
            ]
        ),
    )
    columns = "sku group_sku group_skus group_barcodes"
    assert_rows(
        groups_df,
        columns,
        ("A", "A", 3, 2),
        ("B", "A", 3, 2),
        ("C", "A", 3, 2),
        ("D", "D", 1, 1),
    )


def test_unscannable_barcodes_are_classified_by_fault(
    spark: SparkSession, tables: TablesFactory
) -> None:
    barcodes = {
        "A": "2000000000015",
        "B": "2000000000016",
        "C": "2000000000015 ",
        "D": "200015",
        "E": "2OOO000000015",
    }
    source = tables(
        item_barcodes=[barcode(*entry) for entry in barcodes.items()],
        stock_units=[unit(1, sku="B")],
    )
    expected = [
        ("B", "WRONG_CHECK_DIGIT", 4),
        ("C", "PADDED", 0),
        ("D", "WRONG_LENGTH", 0),
        ("E", "NOT_NUMERIC", 0),
    ]
    assert_rows(
        unscannable_barcodes(spark, source), "sku fault pieces_on_hand", *expected
    )


def test_item_updated_ts_is_latest_across_sources(
    spark: SparkSession, tables: TablesFactory
) -> None:
    storage = [
        {
            "variant": "03",
            "storage_family": "F",
            "cc": 20,
            "yy": 25,
            "mm": 8,
            "dd": 21,
            "hms": 0,
        }
    ]
    items = [
        item(
            "own",
            height=Decimal(10),
            width=Decimal(20),
            depth=Decimal("2.5"),
            scanned_flag="1",
        ),
        item("info", volume=Decimal(0), **split("info", at(20))),
        item(
            "storage", storage=[{"variant": "01", "storage_family": "other"}, *storage]
        ),
        item("barcode"),
    ]
    source = tables(
        item_master=items,
        item_barcodes=[barcode("barcode", "1", **split("updated", at(22)))],
    )
    assert_rows(
        item_rows(spark, source),
        "sku updated_ts calculated_volume measurement_mode storage_family",
        ("own", NOON, 0.5, "Cubiscan", None),
        ("info", at(20), None, "Not Measured", None),
        ("storage", at(21), None, "Manual", "F"),
        ("barcode", at(22), None, "Manual", None),
    )


def test_erp_stock_visibility_rules(spark: SparkSession, tables: TablesFactory) -> None:
    cases = [
        ({}, "VISIBLE"),
        ({"sku": None, "owner": None, "quality": None}, "VISIBLE"),
        ({"reported_ts": None, "receipt_year": 25, "receipt_no": 1}, "VISIBLE"),
        ({"line_no": 1}, "VISIBLE"),
        ({"block_code": "PTW"}, "VISIBLE_BLOCKED"),
        ({"block_code": "PTW", "reported_ts": None}, "NOT_VISIBLE"),
        ({"line_no": 1, "parcel": "P1"}, "NOT_VISIBLE"),
        ({"sku": "7001"}, "NOT_VISIBLE"),
        ({"owner": "gug"}, "NOT_VISIBLE"),
        ({"quality": "STD"}, "NOT_VISIBLE"),
    ]
    source = tables(
        stock_units=[unit(i, **overrides) for i, (overrides, _) in enumerate(cases)],
        receipts=[receipt(1, interface=[{"support": "other", "sent_ts": NOON}])],
        prep_lines=[line(1, 2)],
        shipments=[shipment(1, 2, invoice_code=" ")],
    )
    assert_rows(
        stock_visibility(spark, source),
        "stock_id visibility",
        *enumerate(expected for _, expected in cases),
    )


def test_storage_area_uses_first_matching_rule(
    spark: SparkSession, tables: TablesFactory
) -> None:
    locations = [
        ("0RCD", 1),
        ("0DCD", 1),
        ("0D", 1),
        ("1S", 3874),
        (None, 3875),
        (" 1S", 1),
    ]
    units = [
        unit(i, aisle=aisle, location_id=location_id)
        for i, (aisle, location_id) in enumerate(locations)
    ]
    expected_areas = ["RACKS", "CONSIGNMENT", "DANGEROUS", "SHELVES", "DMS_FLEX", "OTH"]
    stock_df = stock_rows(spark, tables(stock_units=units, item_master=[item()]))
    assert_rows(stock_df, "stock_id storage_area", *enumerate(expected_areas))


def test_stock_positions_count_pieces_of_older_units_as_hidden(
    spark: SparkSession, tables: TablesFactory
) -> None:
    units = [
        unit(1, qty=1),
        unit(2, qty=20, line_no=7),
        unit(3, qty=300, change_ts=None, support="S2"),
    ]
    positions_df = stock_positions(
        spark, tables(stock_units=units, item_master=[item()])
    )
    columns = "location supports pieces free_pieces hidden_pieces newest_stock_id"
    assert_rows(positions_df, columns, ("1SA12B3", 2, 321, 301, 301, 2))


def test_daily_balances_and_ledger_reconciliation(
    spark: SparkSession, tables: TablesFactory
) -> None:
    null_sign_movement = movement(2, sign=None, qty=6, **split("moved", at(14)))
    movements = [movement(1), movement(1), null_sign_movement, movement(3, stock_id=9)]
    source = tables(
        stock_movements=movements,
        stock_units=[unit(1), unit(2), unit(3, stock_type="900")],
    )
    first_day = date(2025, 8, 12)
    second_day = date(2025, 8, 14)
    assert_rows(
        daily_stock_balance(spark, source),
        "day closing_qty next_day",
        (first_day, 20, second_day),
        (second_day, 14, None),
    )
    findings_df = stock_ledger_reconciliation(spark, source)
    assert_rows(
        findings_df,
        "stock_id difference finding",
        (2, 4, "NO_MOVEMENT"),
        (9, -10, "NO_UNIT"),
    )


def test_stock_age_band_boundaries(spark: SparkSession, tables: TablesFactory) -> None:
    units = [
        unit(age, **split("created", NOON - timedelta(days=age)))
        for age in (-1, 0, 30, 31, 180, 181)
    ]
    assert_rows(
        stock_ageing(spark, tables(stock_units=units), run_date=NOON.date()),
        "age_band units oldest_days",
        *[
            ("UNKNOWN", 1, None),
            ("0-30", 2, 30),
            ("31-90", 1, 31),
            ("91-180", 1, 180),
            ("181+", 1, 181),
        ],
    )


def test_sku_crossing_abc_threshold_stays_in_higher_class(
    spark: SparkSession, tables: TablesFactory
) -> None:
    skus = "w" * 15 + "x" * 2 + "y" * 2 + "z"
    classes_df = sku_pick_classes(
        spark, tables(prep_lines=[line(i, 1, sku=sku) for i, sku in enumerate(skus)])
    )
    assert_rows(
        classes_df,
        "sku pick_rank pick_class",
        ("w", 1, "A"),
        ("x", 2, "A"),
        ("y", 3, "B"),
        ("z", 4, "C"),
    )


def test_days_of_cover_is_zero_without_stock_and_null_without_demand(
    spark: SparkSession, tables: TablesFactory
) -> None:
    pick_times = {"both": at(12), "sold out": at(13), "idle": at(1)}
    source = tables(
        prep_lines=[
            line(i, 1, sku=sku, **split("pick", ts))
            for i, (sku, ts) in enumerate(pick_times.items())
        ],
        stock_units=[
            unit(1, sku="both"),
            unit(2, sku="idle"),
            unit(3, sku="sold out", line_no=1),
        ],
    )
    cover_df = stock_days_of_cover(
        spark, source, days=DayRange(date(2025, 8, 11), date(2025, 8, 20))
    )
    assert_rows(
        cover_df, "sku days_of_cover", ("both", 8.0), ("sold out", 0.0), ("idle", None)
    )

"""Tests for outbound preps and their shipments, parcels and loads, using hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime
from hashlib import md5

import pytest
from pyspark.sql import SparkSession

from dockmart import DayRange
from dockmart.plans.outbound.fact import outbound_rows
from dockmart.plans.outbound.instructions import prep_comments
from dockmart.plans.outbound.lead_times import order_cycle_times
from dockmart.plans.outbound.lines import outbound_quantities, prep_line_rollup
from dockmart.plans.outbound.reports import daily_prep_backlog
from dockmart.plans.outbound.shipments import shipment_attributes, shipment_plan_dates
from dockmart.plans.outbound.sink import outbound_sink_conform, outbound_sink_violations
from dockmart.plans.outbound.transport import shipping_request_status
from tests.support import TablesFactory, assert_rows
from tests.warehouse import (
    at,
    code_list_entry,
    header,
    item,
    line,
    order_line,
    order_shipment,
    shipment,
    split,
    unit,
)

PLACEHOLDER_TS = datetime(1, 1, 1)


def test_shipment_attributes_use_per_column_precedence(
    spark: SparkSession, tables: TablesFactory
) -> None:
    shipments = [
        order_shipment(1, country="IT", delivery_block="M", external_id="M"),
        shipment(2, 2, country="FR", delivery_block="C", external_id="C", channel="C"),
        shipment(3, 3, delivery_block="outdated"),
        shipment(4, 3),
    ]
    assert_rows(
        shipment_attributes(
            spark,
            tables(prep_headers=[header(2), header(3), header(4)], shipments=shipments),
        ),
        "prep_no country channel delivery_block external_id",
        (2, "IT", "C", "C", "C"),
        (3, "IT", None, "M", None),
        (4, "IT", None, "M", "M"),
    )


def test_placeholder_timestamp_triggers_fallback_only_for_planned_dates(
    spark: SparkSession, tables: TablesFactory
) -> None:
    ts_cols = ("plan_pack_ts", "created_ts", "recalc_pickup_ts")
    shipments = [
        order_shipment(1, **dict.fromkeys(ts_cols, PLACEHOLDER_TS)),
        shipment(2, 2, **dict.fromkeys(ts_cols, at(14, 7, 5))),
    ]
    assert_rows(
        shipment_plan_dates(
            spark, tables(prep_headers=[header(2)], shipments=shipments)
        ),
        "planned_packing_date planned_packing_time integration_date recalculated_pickup",
        (date(2025, 8, 14), "07:05", None, None),
    )


def test_parcel_counts_use_packed_stock_until_prep_ships(
    spark: SparkSession, tables: TablesFactory
) -> None:
    variants = [
        {"parcel": "P1", "loaded_flag": "1"},
        {"parcel": "P1"},
        {"parcel": "P2"},
        {"parcel": " "},
    ]
    variants.append(
        {"parcel": "P3", "stock_type": "900", "location_id": None, "qty": 1}
    )
    source = tables(
        prep_headers=[header(2), header(3, exit_flag="1")],
        prep_lines=[line(2, 2), line(3, 3)],
        stock_units=[
            unit(10 * prep + i, line_no=prep, **variant)
            for prep in (2, 3)
            for i, variant in enumerate(variants)
        ],
    )
    columns = "prep_no quantity_packed cartons parcels_loaded pieces_loaded"
    assert_rows(
        outbound_quantities(spark, source), columns, (2, 12, 2, 1, 4), (3, 5, 1, 1, 1)
    )


def test_line_rollup_uses_earliest_wave_of_known_items(
    spark: SparkSession, tables: TablesFactory
) -> None:
    lines = [
        line(1, 2, wave_code="007", **split("wave", at(12, 9, 30))),
        line(2, 2, wave_code="001", sku="7001", **split("wave", at(12, 10))),
        line(3, 2, wave_code="000", sku="unknown", **split("wave", at(1))),
    ]
    rollup_df = prep_line_rollup(
        spark, tables(prep_lines=lines, item_master=[item(), item("7001")])
    )
    assert_rows(
        rollup_df,
        "ordered_qty wave wave_code packaging_flag",
        (10, "2025-08-12 09:30 007", "007", 1),
    )


def test_parses_both_shipping_request_id_formats(
    spark: SparkSession, tables: TablesFactory
) -> None:
    request_ids = [
        "LOAD0120250812",
        "20250812_LOAD01-2",
        "LOAD01202508",
        "BY PHONE",
        None,
    ]
    source = tables(
        prep_headers=[
            header(day, load_code="LOAD01", **split("load", at(day)))
            for day in (12, 13)
        ],
        shipments=[
            shipment(i, 99, request_id=request_id)
            for i, request_id in enumerate(request_ids)
        ],
    )
    status_df = shipping_request_status(spark, source)
    assert_rows(
        status_df, "prep_no shipping_request requests", (12, "DONE", 2), (13, None, 0)
    )


def test_distinguishes_missing_comments_from_comments_without_text(
    spark: SparkSession, tables: TablesFactory
) -> None:
    comment_lists = [
        [{"seq": 2, "body": "a"}, {"seq": 1, "body": "b "}],
        [{"seq": 1}],
        [],
        None,
    ]
    result_df = prep_comments(
        spark,
        tables(
            prep_headers=[
                header(i, comments=lines) for i, lines in enumerate(comment_lists)
            ]
        ),
    )
    assert_rows(
        result_df,
        "prep_no comments comment_lines",
        (0, "b  | a", 2),
        (1, "", 0),
        (2, None, 0),
        (3, None, 0),
    )


def test_duplicate_join_keys_do_not_duplicate_preps(
    spark: SparkSession, tables: TablesFactory
) -> None:
    messages = [{"prep_code": "25000000002", "sent_ts": at(day)} for day in (13, 14)]
    source = tables(
        prep_headers=[header(2, carrier="T1", flow="HAL"), header(3)],
        prep_lines=[line(1, 2), line(2, 2)],
        order_lines=[order_line(vas02="BOX")] * 2,
        shipments=[
            shipment(1, 2),
            shipment(2, 2),
            order_shipment(3, transmissions=messages),
            order_shipment(4),
        ],
        item_master=[item(), item(activity="200")],
        code_lists=[
            code_list_entry("CARRIER", "T1", "Rapid"),
            code_list_entry("CARRIER", "T1", "Rapid Ltd"),
        ],
    )
    assert_rows(
        outbound_rows(spark, source),
        "fact_key quantity_ordered vas_code carrier_name flow_description updated_ts",
        (
            md5(b"B257100001O1252").hexdigest(),
            10,
            "BOX",
            "Rapid",
            "Hallmarking",
            at(14),
        ),
    )


def test_sink_reports_violations_and_missing_columns_without_truncating(
    spark: SparkSession, tables: TablesFactory, caplog: pytest.LogCaptureFixture
) -> None:
    source = tables(
        prep_headers=[header(2, customer="CUSTOMER-0003")],
        prep_lines=[line(1, 2)],
        shipments=[shipment(1, 2, eu_flag="1", priority=10)],
        item_master=[item()],
    )
    assert_rows(
        outbound_sink_violations(spark, source),
        "column_name rule value max_length",
        ("customer", "LENGTH", "CUSTOMER-0003", 10),
        ("priority", "DIGITS", "10", None),
    )
    conformed_df = outbound_sink_conform(spark, source)
    assert_rows(
        conformed_df, "customer_code packed_date", ("CUSTOMER-0003", "2025-08-12 12:00")
    )
    assert (
        "no values for: waving_date, truck_departure, creation_order_date"
        in caplog.text
    )


def test_backlog_includes_preps_opened_before_date_range(
    spark: SparkSession, tables: TablesFactory
) -> None:
    shipments = [
        shipment(1, 1, created_ts=at(1), packed_ts=at(12)),
        shipment(2, 2, created_ts=at(9), packed_flag=0),
        shipment(3, 3, created_ts=at(12), packed_ts=at(2)),
    ]
    source = tables(prep_headers=[header(1), header(2), header(3)], shipments=shipments)
    days = [date(2025, 8, day) for day in (11, 12, 13)]
    assert_rows(
        daily_prep_backlog(spark, source, days=DayRange(days[0], days[-1])),
        "day opened closed open_preps aged_preps",
        (days[0], 0, 0, 2, 1),
        (days[1], 1, 2, 1, 0),
        (days[2], 0, 0, 1, 1),
    )


def test_cycle_times_require_both_milestones_in_chronological_order(
    spark: SparkSession, tables: TablesFactory
) -> None:
    shipments = [
        shipment(hour, hour, created_ts=at(12, hour)) for hour in (8, 10, 11, 13)
    ]
    source = tables(
        prep_headers=[header(row["prep_no"]) for row in shipments], shipments=shipments
    )
    assert_rows(
        order_cycle_times(spark, source),
        "leg preps median_minutes max_minutes",
        ("PACKING", 3, 120, 240),
    )

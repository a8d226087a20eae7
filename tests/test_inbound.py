"""Tests for the inbound and yard plans, using hand-computed expected results."""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import SparkSession

from dockmart import ChangeWindow, Site, Yard
from dockmart.plans.inbound.fact import inbound_rows, inbound_window
from dockmart.plans.inbound.reports import (
    appointment_punctuality,
    inbound_discrepancies,
)
from dockmart.plans.yard.reports import yard_hourly_occupancy
from dockmart.plans.yard.timeline import AT_BAY, AT_GATE, DOCKED, GONE, yard_timeline
from tests.support import TablesFactory, assert_rows
from tests.warehouse import (
    announcement,
    at,
    code_list_entry,
    movement,
    receipt,
    split,
    yard_event,
)


def test_sums_announcements_but_deduplicates_movements_and_interface_entries(
    spark: SparkSession, tables: TablesFactory
) -> None:
    entries = [{"support": "S1", "put_away_ts": at(12, hour)} for hour in (14, 15)]
    source = tables(
        expected_inbound=[announcement(), announcement(), announcement(support="S2")],
        stock_movements=[
            movement(1),
            movement(1),
            movement(2, support="S3"),
            movement(3, receipt_no=2),
        ],
        receipts=[receipt(1, interface=entries), receipt(2, validated_cc=0)],
    )
    assert_rows(
        inbound_rows(spark, source),
        "support forecast_qty actual_qty put_away_at",
        ("S1", 20, 10, at(12, 15)),
        ("S2", 10, 0, None),
        ("S3", 0, 10, None),
    )
    assert_rows(
        inbound_discrepancies(spark, source),
        "positions short_qty over_qty unannounced_qty",
        (3, 20, 10, 10),
    )


def test_fact_key_includes_site_and_encodes_nulls_as_na(
    spark: SparkSession, tables: TablesFactory
) -> None:
    source = tables(
        expected_inbound=[announcement(), announcement(depot="002", support=None)]
    )
    expected_key = md5(b"C-002-100/8001-NA-NA-D1").hexdigest()
    assert_rows(
        inbound_rows(spark, source, site=Site("002", "100", "C")),
        "fact_key building",
        (expected_key, "C"),
    )


def test_change_window_filters_movements_by_receipt_timestamp(
    spark: SparkSession, tables: TablesFactory
) -> None:
    source = tables(
        expected_inbound=[announcement()],
        stock_movements=[movement(1), movement(2, support="S2", change_ts=at(25))],
        receipts=[receipt(1, change_ts=at(20))],
    )
    result_df = inbound_window(spark, source, window=ChangeWindow(at(20), at(21)))
    assert_rows(result_df, "support forecast_qty actual_qty", ("S1", 0, 10))


def test_timeline_uses_earliest_events_for_known_docks_in_selected_yard(
    spark: SparkSession, tables: TablesFactory
) -> None:
    history = [
        yard_event("A1", AT_GATE, at(12, 9), plate="ZZ"),
        yard_event("A1", AT_GATE, at(12, 8), plate="AA"),
        yard_event("A1", AT_BAY, at(12, 10), status=DOCKED, dock="unknown"),
        yard_event("A1", AT_BAY, at(12, 11), status=DOCKED, dock="7"),
        yard_event("A1", GONE, at(12, 13), yard_depot="5"),
    ]
    source = tables(
        yard_history=history, code_lists=[code_list_entry("DOCK", "7", "North")]
    )
    columns = "gate_in plate bay_in dock"
    assert_rows(
        yard_timeline(spark, source),
        f"{columns} gate_out",
        (at(12, 8), "ZZ", at(12, 11), "North", None),
    )
    assert_rows(
        yard_timeline(spark, source, yard=Yard("1", "5")),
        "gate_in gate_out",
        (None, at(12, 13)),
    )


def test_simultaneous_departure_and_arrival_do_not_overlap(
    spark: SparkSession, tables: TablesFactory
) -> None:
    visits = {
        "A": (at(12, 8, 10), at(12, 8, 30)),
        "B": (at(12, 8, 30), at(12, 11)),
        "C": (at(12, 10), at(12, 10, 5)),
    }
    history = [
        yard_event(name, *event)
        for name, times in visits.items()
        for event in zip((AT_GATE, GONE), times)
    ]
    assert_rows(
        yard_hourly_occupancy(spark, tables(yard_history=history)),
        "hour_start arrivals departures trucks_at_start peak_trucks",
        (at(12, 8), 2, 1, 0, 1),
        (at(12, 9), 0, 0, 1, 1),
        (at(12, 10), 1, 1, 2, 2),
        (at(12, 11), 0, 1, 0, 0),
    )


def test_punctuality_uses_earliest_receipt_slot_per_appointment(
    spark: SparkSession, tables: TablesFactory
) -> None:
    slots = [
        ("A", at(12, 8)),
        ("A", at(12, 9)),
        ("B", at(12, 8, 50)),
        ("C", at(12, 10)),
        ("D", at(12, 9)),
    ]
    source = tables(
        receipts=[
            receipt(i, appointment=name, **split("planned", slot))
            for i, (name, slot) in enumerate(slots)
        ],
        yard_history=[yard_event(name, AT_GATE, at(12, 9)) for name in "ABC"],
    )
    report_df = appointment_punctuality(spark, source, grace_minutes=10)
    assert_rows(
        report_df,
        "appointments early on_time late not_seen mean_delay_minutes",
        (4, 1, 1, 1, 1, 60.0),
    )

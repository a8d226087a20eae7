"""Tests for reports, change windows and audits against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from dockmart import ChangeWindow
from dockmart.loading.audits import fact_key_audit
from dockmart.plans.audits.source_quality import join_fanout_check, split_time_audit
from dockmart.plans.billing.services import order_line_slots
from dockmart.plans.inbound.reports import appointment_punctuality, dock_to_stock_times
from dockmart.plans.items.fact import item_master_window
from dockmart.plans.outbound.fact import outbound_window
from dockmart.plans.outbound.instructions import outbound_vas_summary
from dockmart.plans.outbound.lead_times import carrier_punctuality, order_cycle_times
from dockmart.plans.outbound.reports import (
    order_fulfilment,
    outbound_flow_volumes,
    packing_punctuality,
)
from dockmart.plans.outbound.shipments import shipment_milestones
from dockmart.plans.outbound.transport import load_transport
from dockmart.plans.productivity.activities import daily_picking, daily_shipping
from dockmart.plans.stock.fact import stock_window
from dockmart.plans.stock.places import stock_storage_areas
from dockmart.plans.yard.reports import yard_dwell_daily
from dockmart.plans.yard.timeline import AT_BAY, AT_GATE, DOCKED, GONE, RELEASED
from tests.support import TablesFactory, assert_rows, assert_same_rows
from tests.warehouse import (
    NOON,
    announcement,
    at,
    barcode,
    code_list_entry,
    header,
    item,
    line,
    movement,
    order_line,
    order_shipment,
    receipt,
    shipment,
    split,
    unit,
    yard_event,
)

PLACEHOLDER_TS = datetime(1, 1, 1)
MONDAY = date(2025, 8, 11)
TUESDAY = date(2025, 8, 12)
WINDOW = ChangeWindow(at(10), at(20))


def test_order_lines_are_deduplicated_only_when_slots_match(
    spark: SparkSession, tables: TablesFactory
) -> None:
    lines = [
        order_line(),
        order_line(qty=None, change_ts=at(13)),
        order_line(vas02=" " * 7 + "x", vas25=" box"),
    ]
    assert_rows(
        order_line_slots(
            spark, tables(order_lines=[*lines, order_line(launch_status=" ")])
        ),
        "slot vas_code slot_text qty source_rows last_change",
        (1, "LBL0001", "LBL0001 left sleeve", 3, 2, at(13)),
        (1, "LBL0001", "LBL0001 left sleeve", 3, 1, NOON),
        (25, "box", " box", 3, 1, NOON),
    )


def test_dock_to_stock_percentiles_use_nearest_rank(
    spark: SparkSession, tables: TablesFactory
) -> None:
    wait_seconds = [10.9, 20, 30, 100, -1]
    entries = [
        {"support": f"S{i}", "put_away_ts": NOON + timedelta(0, wait)}
        for i, wait in enumerate(wait_seconds)
    ]
    source = tables(
        receipts=[receipt(1, interface=entries)],
        stock_movements=[movement(i, support=f"S{i}") for i in range(6)],
        yard_history=[yard_event("A1", AT_GATE, NOON)],
        item_master=[item()],
    )
    assert_same_rows(
        dock_to_stock_times(spark, source).collect(),
        [(MONDAY, "BAGS", 4, 40, 40.0, 20, 100, 100)],
    )


def test_invalid_yard_visits_are_counted_but_excluded_from_averages(
    spark: SparkSession, tables: TablesFactory
) -> None:
    steps = [(AT_GATE, None), (AT_BAY, DOCKED), (AT_BAY, RELEASED), (GONE, None)]
    minutes_by_visit = {
        "sound": [0, 10, 30, 35],
        "brisk": [0, 0, 1, 1],
        "mixed": [0, 20, 10, 30],
        "open": [0, 5],
        "new": [0],
    }
    events = [
        yard_event(appointment, state, at(12, 8, minute), status=status, dock="D1")
        for appointment, minutes in minutes_by_visit.items()
        for (state, status), minute in zip(steps, minutes)
    ]
    assert_same_rows(
        yard_dwell_daily(
            spark,
            tables(
                yard_history=events, code_lists=[code_list_entry("DOCK", "D1", "North")]
            ),
        ).collect(),
        [
            (TUESDAY, "North", 4, 1, 1, 5.0, 10.5, 18.0),
            (TUESDAY, None, 1, 1, 0, None, None, None),
        ],
    )


def test_item_window_filters_on_latest_change_timestamp(
    spark: SparkSession, tables: TablesFactory
) -> None:
    item_updates = {
        "start": at(10),
        "end": at(20),
        "old": at(1),
        "recoded": at(1),
        "later": NOON,
    }
    barcode_updates = {"recoded": at(15), "later": at(25)}
    source = tables(
        item_master=[item(sku, updated_ts=ts) for sku, ts in item_updates.items()],
        item_barcodes=[
            barcode(sku, "1", **split("updated", ts))
            for sku, ts in barcode_updates.items()
        ],
    )
    items_df = item_master_window(spark, source, window=WINDOW)
    assert_rows(items_df, "sku updated_ts", ("start", at(10)), ("recoded", at(15)))


def test_stock_window_joins_lookup_rows_changed_outside_window(
    spark: SparkSession, tables: TablesFactory
) -> None:
    packed_unit = unit(
        1, change_ts=at(10), parcel="P1", line_no=1, receipt_year=25, receipt_no=1
    )
    source = tables(
        stock_units=[
            packed_unit,
            unit(2),
            unit(3, change_ts=at(20)),
            unit(4, change_ts=None),
        ],
        receipts=[receipt(1, change_ts=at(1))],
        prep_lines=[line(1, 2, change_ts=at(1))],
        shipments=[shipment(1, 2, invoice_code="I1", change_ts=at(25))],
        item_master=[item(updated_ts=at(1))],
        item_barcodes=[barcode("8001", "123")],
    )
    columns = "stock_id inbound_ref ean visibility"
    stock_df = stock_window(spark, source, window=WINDOW)
    assert_rows(
        stock_df, columns, (1, "D1", "123", "NOT_VISIBLE"), (2, None, "123", "VISIBLE")
    )


def test_storage_area_summary_uses_first_matching_rule(
    spark: SparkSession, tables: TablesFactory
) -> None:
    units = [
        unit(1),
        unit(2, aisle="3TCD", location_id=2, qty=None, sku=None),
        unit(3, location_id=3874),
        unit(4, location_id=3875, aisle="0DCS"),
        unit(5, aisle="0DCS"),
        unit(6, aisle="1s", loc5=None),
        unit(7, location_id=None),
    ]
    assert_same_rows(
        stock_storage_areas(spark, tables(stock_units=units)).collect(),
        [
            ("SHELVES", "B3", 2, 4, 2, 1, 1),
            ("SHELVES", "B1", 1, 4, 1, 1, 1),
            ("DMS_FLEX", "B2", 1, 4, 1, 1, 1),
            ("CONSIGNMENT", "B3", 1, 4, 1, 1, 1),
            ("OTH", None, 1, 4, 1, 1, 1),
        ],
    )


def test_outbound_window_sums_only_changed_lines_but_keeps_attributes(
    spark: SparkSession, tables: TablesFactory
) -> None:
    before_window = {"change_ts": at(1)}
    transmissions = [{"prep_code": "25000000001", "sent_ts": NOON}]
    source = tables(
        prep_headers=[header(1, mother_no=None), header(2, **before_window), header(3)],
        prep_lines=[
            line(1, 1, picked_qty=0),
            line(2, 1, **before_window),
            line(3, 2),
            line(4, 3, **before_window),
        ],
        order_lines=[order_line(**before_window)],
        shipments=[
            order_shipment(
                1, country="IT", transmissions=transmissions, **before_window
            )
        ],
        item_master=[item()],
    )
    columns = "prep_no quantity_ordered country vas_code transmitted_at"
    assert_rows(
        outbound_window(spark, source, window=WINDOW),
        columns,
        (1, 5, "IT", "LBL0001", None),
    )


def test_cancel_date_comes_from_order_unless_prep_is_cancelled(
    spark: SparkSession, tables: TablesFactory
) -> None:
    transmissions = [
        {"prep_code": "25000000001", "sent_ts": at(day)} for day in (15, 14)
    ]
    source = tables(
        prep_headers=[
            *(
                header(1),
                header(2),
                header(3),
                header(4, total_qty=0),
                header(5, total_qty=None),
            ),
            header(6, total_qty=0, order_ref="O6"),
        ],
        shipments=[
            shipment(
                1, 1, shipped_flag=2, shipped_ts=at(13), invoice_ts=PLACEHOLDER_TS
            ),
            shipment(
                2, 2, packed_flag=0, shipped_ts=at(13), transmissions=transmissions
            ),
            order_shipment(3, packed_flag=None, packed_ts=at(9), invoice_ts=at(10)),
            order_shipment(4, order_ref="O6"),
        ],
    )
    assert_rows(
        shipment_milestones(spark, source),
        "prep_no packed_at shipped_at invoiced_at cancel_at transmitted_at",
        (1, NOON, at(13), None, NOON, at(15)),
        (2, None, None, None, None, None),
        (3, None, None, at(10), at(9), None),
        (4, None, None, at(10), None, None),
        (5, None, None, at(10), at(9), None),
        (6, NOON, None, None, NOON, None),
    )


def test_load_transport_joins_carrier_and_yard_events(
    spark: SparkSession, tables: TablesFactory
) -> None:
    source = tables(
        prep_headers=[
            header(
                1,
                load_code="L1",
                carrier="DHL",
                appointment="A1",
                **split("load", NOON),
            ),
            header(
                2,
                load_code=" ",
                carrier="dhl",
                appointment="WALK-IN",
                **split("load", NOON) | {"load_mm": 13},
            ),
            header(3),
        ],
        code_lists=[
            *(code_list_entry("CARRIER", "DHL", label) for label in ("B", None, "A")),
            code_list_entry("DOCK", "D1", None),
        ],
        yard_history=[
            *(yard_event("A1", AT_GATE, at(12, hour)) for hour in (9, 8)),
            *(
                yard_event(
                    "A1", AT_BAY, at(12, hour), status=DOCKED, dock=f"D{hour - 10}"
                )
                for hour in (10, 11)
            ),
            *(yard_event(appointment, GONE, NOON) for appointment in ("WALK-IN", None)),
        ],
    )
    assert_same_rows(
        load_transport(spark, source).collect(),
        [
            (25, 1, "L1", TUESDAY, "DHL", "A", at(12, 8), at(12, 11), None),
            (25, 2, " ", None, "dhl", None, None, None, NOON),
            (25, 3, None, None, None, None, None, None, None),
        ],
    )


def test_vas_summary_includes_only_services_of_picked_skus(
    spark: SparkSession, tables: TablesFactory
) -> None:
    source = tables(
        prep_headers=[header(2, closed_flag="1"), header(3), header(4, order_ref="O4")],
        prep_lines=[line(1, 2), line(2, 2), line(3, 3, picked_qty=0), line(4, 4)],
        order_lines=[
            order_line(vas02="BOX0001", vas03="LBL0001"),
            order_line(sku="8002", vas01="AAA0001"),
        ],
        code_lists=[code_list_entry("VAS", "BOX0001  ", "gift box (#REBOXING)")],
    )
    assert_same_rows(
        outbound_vas_summary(spark, source).collect(),
        [
            (25, 2, "1", 2, "BOX0001", "REBOXING"),
            (25, 3, "0", 0, None, None),
            (25, 4, "0", 0, None, None),
        ],
    )


def test_flow_volumes_include_unknown_flows_and_null_dates(
    spark: SparkSession, tables: TablesFactory
) -> None:
    van_flow = {"flow": "VAN", **split("load", NOON)}
    headers = [
        header(1, **van_flow),
        header(2, total_qty=0, **van_flow),
        header(3, total_qty=None, done_qty=None, **van_flow),
    ]
    volumes_df = outbound_flow_volumes(
        spark, tables(prep_headers=[*headers, header(4, flow="van")])
    )
    assert_same_rows(
        volumes_df.collect(),
        [(TUESDAY, "VAN", "Vanilla", 3, 1, 10), (None, "van", None, 1, 0, 5)],
    )


def test_order_fulfilment_counts_shipped_units_of_non_cancelled_preps(
    spark: SparkSession, tables: TablesFactory
) -> None:
    prep_overrides = {
        1: {},
        2: {"total_qty": 0},
        3: {"order_no": 8},
        4: {"order_no": 9},
        5: {"order_no": 10, "total_qty": 0},
    }
    shipped_units = [(1, 1), (1, 3), (2, 5), (3, 5)]
    source = tables(
        prep_headers=[
            *(header(prep, **overrides) for prep, overrides in prep_overrides.items()),
            header(6, order_no=None),
        ],
        prep_lines=[line(prep, prep) for prep in prep_overrides],
        stock_units=[
            *(
                unit(i, stock_type="900", line_no=line_no, qty=qty)
                for i, (line_no, qty) in enumerate(shipped_units)
            ),
            unit(9, line_no=4),
        ],
    )
    assert_rows(
        order_fulfilment(spark, source),
        "order_no preps cancelled_preps ordered_qty picked_qty shipped_qty fill_rate status",
        (7, 2, 1, 5, 5, 4, 0.8, "PARTIAL"),
        (8, 1, 0, 5, 5, 5, 1.0, "COMPLETE"),
        (9, 1, 0, 5, 5, 0, 0.0, "OPEN"),
        (10, 1, 1, 0, 0, 0, None, "CANCELLED"),
    )


def test_packing_at_deadline_is_on_time(
    spark: SparkSession, tables: TablesFactory
) -> None:
    headers = [
        header(1),
        header(2),
        header(3, total_qty=None),
        header(4, total_qty=0),
        header(5, order_ref=None),
    ]
    source = tables(
        prep_headers=headers,
        shipments=[
            order_shipment(9, latest_pack_ts=NOON, channel="WEB"),
            shipment(1, 1, latest_pack_ts=at(1)),
            shipment(2, 2, packed_ts=at(12, 12, 45)),
            shipment(3, 3, packed_ts=PLACEHOLDER_TS),
            shipment(5, 5, latest_pack_ts=at(11), packed_flag=0),
        ],
    )
    assert_same_rows(
        packing_punctuality(spark, source).collect(),
        [(TUESDAY, "WEB", 3, 1, 1, 1, 45.0), (MONDAY, None, 1, 0, 0, 1, None)],
    )


def test_carrier_punctuality_uses_truck_departure_date(
    spark: SparkSession, tables: TablesFactory
) -> None:
    source = tables(
        prep_headers=[
            *(
                header(prep, carrier="DHL", appointment=f"A{prep}")
                for prep in (1, 2, 3)
            ),
            header(4),
        ],
        shipments=[order_shipment(1, pickup_ts=at(12, 6))],
        yard_history=[
            yard_event("A1", GONE, at(12, 23)),
            yard_event("A2", GONE, at(14)),
        ],
    )
    assert_rows(
        carrier_punctuality(spark, source),
        "week carrier preps on_time late not_collected mean_days_late",
        (MONDAY, "DHL", 3, 1, 1, 1, 2.0),
        (MONDAY, None, 1, 0, 0, 1, None),
    )


def test_cycle_times_and_punctuality_cover_every_site(
    spark: SparkSession, tables: TablesFactory
) -> None:
    depots = ["001", "002"]
    source = tables(
        prep_headers=[header(1, depot=depot) for depot in depots],
        shipments=[
            shipment(int(depot), 1, depot=depot, created_ts=at(11), pickup_ts=NOON)
            for depot in depots
        ],
        receipts=[
            receipt(1, depot=depot, **split("planned", NOON)) for depot in depots
        ],
    )
    for report in (order_cycle_times, carrier_punctuality, appointment_punctuality):
        assert_rows(
            report(spark, source), "depot activity", ("001", "100"), ("002", "100")
        )


def test_picks_are_aggregated_by_type_workshop_and_family(
    spark: SparkSession, tables: TablesFactory
) -> None:
    picks = [
        *(
            ("004", "105", "none", 1),
            ("004", "300", "CAPO_A", 2),
            ("004", "305", "CAPO_S", 4),
        ),
        *(
            ("004", "300", "none", 8),
            ("003", "100", "none", -16),
            ("003", "400", "CAPO_S", 32),
        ),
        *(
            ("003", "400", "CAPO_V", 64),
            ("002", "300", None, 1),
            ("002", "000", None, 1),
            ("002", "400", None, 1),
        ),
    ]
    completed_pick = {
        "pick_done": "1",
        "pick_void": "0",
        "pick_support": "S1",
        **split("pick", NOON),
    }
    lines = [
        line(
            i,
            1,
            pick_type=pick_type,
            workshop=workshop,
            sku=sku,
            picked_qty=qty,
            **completed_pick,
        )
        for i, (pick_type, workshop, sku, qty) in enumerate(picks)
    ]
    source = tables(
        prep_lines=[*lines, lines[0] | {"line_no": 99, "pick_void": "1"}],
        item_master=[
            item(family, family=family) for family in ("CAPO_A", "CAPO_S", "CAPO_V")
        ],
    )
    assert_same_rows(
        daily_picking(spark, source).collect(), [(TUESDAY, 1, 2, 4, -16, 32, 64, 2)]
    )


def test_parcel_is_counted_once_per_shipping_day(
    spark: SparkSession, tables: TablesFactory
) -> None:
    shipped_units = [
        (1, "P1", 11),
        (1, "P1", 12),
        (2, "P1", 12),
        (2, " ", 12),
        (3, "P3", 12),
        (404, "P4", 12),
    ]
    source = tables(
        prep_headers=[header(1), header(2), header(3, order_ref=None)],
        prep_lines=[line(prep, prep) for prep in (1, 2, 3)],
        stock_units=[
            unit(
                i,
                stock_type="900",
                line_no=line_no,
                parcel=parcel,
                **split("created", at(day)),
            )
            for i, (line_no, parcel, day) in enumerate(shipped_units)
        ],
    )
    assert_same_rows(
        daily_shipping(spark, source).collect(), [(MONDAY, 1, 1, 4), (TUESDAY, 1, 2, 8)]
    )


def test_key_audit_counts_rows_a_merge_would_drop(
    spark: SparkSession, tables: TablesFactory
) -> None:
    source = tables(
        prep_headers=[header(2), header(3, order_no=None)],
        prep_lines=[line(1, 2), line(2, 2, owner="GUF"), line(3, 3)],
        order_lines=[order_line()],
        shipments=[shipment(1, 2), shipment(2, 3, packed_ts=None)],
        stock_units=[unit(1), unit(2), unit(3), unit(4, owner=None)],
        expected_inbound=[announcement(), announcement(asn="N2")],
        item_master=[item(), item(activity="200")],
    )
    assert_same_rows(
        fact_key_audit(spark, source).collect(),
        [
            ("billing_day", 3, 1, 1, 1, 1, 2),
            ("billing_code", 3, 0, 2, 1, 1, 2),
            ("stock", 4, 1, 1, 1, 2, 3),
            ("inbound", 2, 0, 1, 1, 1, 2),
            ("outbound", 2, 1, 1, 0, 0, 1),
            ("item", 2, 0, 1, 1, 1, 2),
        ],
    )


def test_join_fanout_check_counts_extra_matches(
    spark: SparkSession, tables: TablesFactory
) -> None:
    source = tables(
        prep_headers=[header(1, carrier="DHL"), header(2)],
        shipments=[
            *(shipment(i, 1) for i in (1, 2, 3)),
            order_shipment(4),
            order_shipment(5),
        ],
        code_lists=[
            code_list_entry("CARRIER", "DHL", None),
            code_list_entry("DOCK", "DHL", None),
        ],
        receipts=[
            receipt(
                1, interface=[{"support": "S1"}, {"support": "S1"}, {"support": None}]
            )
        ],
        stock_movements=[movement(1), movement(1), movement(2, support=None)],
    )
    assert_same_rows(
        join_fanout_check(spark, source).collect(),
        [
            ("child_shipment", 2, 1, 1, 2, 3),
            ("mother_shipment", 2, 0, 2, 2, 2),
            ("carrier", 2, 1, 0, 0, 1),
            ("item_by_sku", 0, 0, 0, 0, 0),
            ("receipt_interface", 3, 1, 2, 2, 2),
        ],
    )


def test_split_time_audit_assigns_first_matching_status(
    spark: SparkSession, tables: TablesFactory
) -> None:
    cases = [
        {},
        {"moved_hms": 5},
        {"moved_hms": 240000},
        {"moved_mm": 2, "moved_dd": 29, "moved_hms": 99},
    ]
    cases += [
        {"moved_hms": None},
        {f"moved_{part}": 0 for part in ("cc", "yy", "mm", "dd")},
    ]
    source = tables(stock_movements=[movement(1, **overrides) for overrides in cases])
    assert_rows(
        split_time_audit(spark, source),
        "status row_count earliest latest",
        ("VALID", 2, at(12).replace(second=5), NOON),
        *(
            (status, 1, None, None)
            for status in ("BAD_TIME", "BAD_DATE", "NULL", "NONE")
        ),
    )

"""Tests for selective reloads and upserts into the reporting table."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dockmart.loading.incremental import IncrementalLoad
from dockmart.loading.recovery import SimulatedCrash, CrashBeforeWatermark
from dockmart.loading.reloads import reload
from dockmart.loading.specs import BILLING_LOAD, OUTBOUND_LOAD, OUTBOUND_REPORT_LOAD
from dockmart.storage.control import LoadState
from tests.support import TablesFactory, assert_rows
from tests.warehouse import (
    NOON,
    at,
    header,
    item,
    line,
    order_line,
    order_shipment,
    shipment,
    yard_event,
)


@pytest.fixture
def mart(tmp_path: Path) -> str:
    return str(tmp_path / "mart")


def test_rejected_preps_reload_after_value_is_fixed_or_column_is_widened(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    def create_source(first_carrier: str) -> str:
        carriers = {1: first_carrier, 2: "0000555555", 3: "far too long for any"}
        return tables(
            prep_headers=[header(prep, order_ref=f"O{prep}") for prep in carriers],
            prep_lines=[line(prep, prep) for prep in carriers],
            shipments=[
                order_shipment(prep, order_ref=f"O{prep}", erp_carrier=code)
                for prep, code in carriers.items()
            ],
            item_master=[item()],
        )

    load = IncrementalLoad(spark, OUTBOUND_LOAD, mart)
    assert load.run(create_source("far too long for any")).set_aside == 3
    report_df = reload(
        spark,
        create_source("DHL"),
        mart=mart,
        rejected=True,
        widths={"erp_carrier": 10},
    )
    assert_rows(
        report_df, "run taken inserted set_aside mark_after", (2, 3, 2, 1, NOON)
    )
    assert_rows(
        load.fact.read(),
        "prep_no erp_carrier first_run",
        (1, "DHL", 2),
        (2, "0000555555", 2),
    )
    assert_rows(
        load.rejects.read().filter("run = 2"),
        "prep_no reason",
        (3, "erp_carrier: LENGTH"),
    )


def test_reload_applies_all_filters_and_preserves_watermark(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    source = tables(
        prep_headers=[
            header(1),
            header(2, order_ref="O2"),
            header(3, principal=None),
            header(4, principal="XYZ"),
        ],
        prep_lines=[line(prep, prep) for prep in range(1, 5)],
        shipments=[
            order_shipment(1),
            order_shipment(2, order_ref="O2"),
            shipment(3, 3),
        ],
        item_master=[item()],
    )
    load = IncrementalLoad(spark, OUTBOUND_LOAD, mart)
    load.control.record(OUTBOUND_LOAD.name, LoadState(at(1), 7))
    assert (
        load.reload(
            source, {"brands": ["ABC", "XYZ"], "orders": ["O1", "o2"]}, run=8
        ).taken
        == 2
    )
    assert_rows(load.fact.read(), "prep_no last_run", (1, 8), (3, 8))

    version_before = load.fact.version()
    assert load.reload(source, {"orders": ["O2"]}, run=8).taken == 2
    assert [
        load.reload(source, filters).taken
        for filters in ({}, {"brands": [], "orders": ["O1"]})
    ] == [0, 0]
    assert load.fact.version() == version_before and load.control.state(
        OUTBOUND_LOAD.name
    ) == LoadState(at(1), 10)
    with pytest.raises(ValueError, match="neither repeats nor follows"):
        load.reload(source, {}, run=8)
    with pytest.raises(ValueError, match="unknown filters"):
        load.reload(source, {"services": ["LBL0001"]})


def test_billing_reload_recovers_interrupted_run_first(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    def create_source(ordered_qty: int) -> str:
        lines = [order_line(vas02="BOX0001", qty=ordered_qty)]
        base_tables = {
            "prep_lines": [line(1, 2)],
            "shipments": [shipment(1, 2)],
            "item_master": [item()],
        }
        return tables(prep_headers=[header(2)], order_lines=lines, **base_tables)

    failing_load = IncrementalLoad(spark, BILLING_LOAD, mart)
    failing_load.control = CrashBeforeWatermark(spark, mart)
    with pytest.raises(SimulatedCrash):
        failing_load.run(create_source(3))
    filters = {
        "services": ["BOX0001"],
        "orders": ["O1"],
        "brands": ["GG"],
        "preps": ["25/000000002"],
    }
    assert_rows(
        reload(spark, create_source(4), mart=mart, load=BILLING_LOAD.name, **filters),
        "run mark_after",
        (2, NOON),
    )
    assert_rows(
        failing_load.fact.read(),
        "vas_code quantity_fix last_run",
        ("LBL0001", 3, 1),
        ("BOX0001", 4, 2),
    )


def test_report_load_upserts_dates_as_strings_and_leaves_comments_null(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    base_tables = {
        "prep_headers": [
            header(1, comments=[{"seq": 1, "body": "long " * 20}]),
            header(2, done_qty=10**10),
            header(3, appointment="A1"),
        ],
        "prep_lines": [line(prep, prep) for prep in (1, 2, 3)],
        "yard_history": [yard_event("A1", 20, NOON, plate="P" * 21)],
        "item_master": [item()],
    }
    load = IncrementalLoad(spark, OUTBOUND_REPORT_LOAD, mart)
    columns = "prep_no packed_date invoiced_at delivery_date comments updated_date first_run last_run"
    load.run(
        tables(
            shipments=[
                shipment(
                    1, 1, invoice_ts=NOON.replace(second=59), delivery_ts=at(20, 9)
                )
            ],
            **base_tables,
        )
    )
    assert_rows(
        load.fact.read(),
        columns,
        (1, "2025-08-12 12:00", "2025-08-12 12:00", "2025-08-20", None, NOON, 1, 1),
    )
    assert_rows(
        load.rejects.read(),
        "prep_no reason",
        (2, "quantity_picked: DIGITS"),
        (3, "plate: LENGTH"),
    )

    load.run(
        tables(
            shipments=[shipment(2, 1, packed_ts=at(13, 18), change_ts=at(14))],
            **base_tables,
        )
    )
    assert_rows(
        load.fact.read(),
        columns,
        (1, "2025-08-13 18:00", None, None, None, at(14), 1, 2),
    )
    assert_rows(
        load.control.table.read(), "load_name mark", ("outbound_report_load", at(14))
    )

"""Tests for incremental loads: watermarks, late-arriving rows, key conflicts, failure recovery and corrections."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from dockmart import DayRange, Replica, Table
from dockmart.functions.times import MIN_TIMESTAMP
from dockmart.loading.corrections import (
    apply_deletions,
    billing_fact_backfill,
    prep_totals_soft_delete,
    rebuild_billing_days,
    shipment_status_upsert,
)
from dockmart.loading.incremental import IncrementalLoad, LoadSpec
from dockmart.loading.mart import refresh
from dockmart.loading.recovery import (
    SimulatedCrash,
    CrashBeforeWatermark,
    CrashDuringWrite,
)
from dockmart.loading.specs import (
    BILLING_LOAD,
    BILLING_LOAD_BY_CODE,
    INBOUND_LOAD,
    OUTBOUND_LOAD,
    STOCK_LOAD,
)
from dockmart.loading.sync import sync_billing
from dockmart.plans.billing.fact import billing_rows
from dockmart.storage.control import ControlTable, LoadState, RunLog, RunResult
from tests.support import (
    TablesFactory,
    assert_rows,
    assert_same_rows,
    count_rows_on_disk,
    sample_folder,
    settings,
)
from tests.warehouse import (
    NOON,
    announcement,
    at,
    header,
    item,
    line,
    movement,
    order_line,
    order_shipment,
    receipt,
    shipment,
    unit,
)

ITEMS = [item()]


@pytest.fixture
def mart(tmp_path: Path) -> str:
    return str(tmp_path / "mart")


def load_from_watermark(
    watermark: datetime, spark: SparkSession, spec: LoadSpec, source: str, mart: str
) -> DataFrame:
    """Run one load from ``watermark`` into an empty fact table and return its rows."""
    load = IncrementalLoad(spark, spec, mart)
    load.control.record(spec.name, LoadState(watermark, last_run=1))
    load.run(source)
    return load.fact.read()


def test_lookback_window_includes_late_rows_up_to_its_boundary(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    load = IncrementalLoad(spark, STOCK_LOAD, mart, safety_hours=2)
    first_result = load.run(tables(item_master=ITEMS, stock_units=[unit(1)]))
    assert first_result == RunResult(
        "stock_load", 1, MIN_TIMESTAMP, NOON, taken=1, inserted=1
    )

    lookback_start = NOON - timedelta(hours=2)
    late_units = [
        unit(2, aisle="2S", change_ts=lookback_start),
        unit(3, aisle="3S", change_ts=lookback_start - timedelta(microseconds=1)),
        unit(4, aisle="4S", change_ts=None),
    ]
    second_result = load.run(
        tables(item_master=ITEMS, stock_units=[unit(1, qty=None), *late_units])
    )
    assert second_result == RunResult(
        "stock_load", 2, NOON, NOON, taken=2, inserted=1, updated=1
    )
    assert_rows(
        load.fact.read(),
        "stock_id qty first_run last_run",
        (1, None, 1, 2),
        (2, 4, 2, 2),
    )


def test_watermark_never_decreases_and_empty_batch_leaves_fact_unchanged(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    load = IncrementalLoad(spark, STOCK_LOAD, mart)
    load.run(tables(item_master=ITEMS, stock_units=[unit(1)]))
    assert (
        load.run(
            tables(item_master=ITEMS, stock_units=[unit(2, change_ts=at(12, 11))])
        ).mark_after
        == NOON
    )

    version_before = load.fact.version()
    assert load.run(tables()) == RunResult("stock_load", 3, NOON, NOON)
    assert load.fact.version() == version_before
    assert load.control.state("stock_load") == LoadState(NOON, 3)


@pytest.mark.parametrize(
    "spec", [STOCK_LOAD, OUTBOUND_LOAD], ids=lambda spec: spec.name
)
def test_hourly_run_writes_only_upserted_rows(
    spark: SparkSession, mart: str, spec: LoadSpec
) -> None:
    replica = Replica.of(spark, sample_folder("sf0.1"))
    load = IncrementalLoad(spark, spec, mart)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        load.run(replica.landed_before(at(27, 12), spec.feeds))
    assert len(load.fact.read().inputFiles()) >= 32
    count_before = count_rows_on_disk(load.fact)
    result = load.run(replica.landed_before(at(27, 13), spec.feeds))
    assert result.updated > 0
    assert (
        count_rows_on_disk(load.fact) - count_before
        == result.inserted + result.updated
        < count_before / 10
    )


def test_rejects_negative_lookback(spark: SparkSession, mart: str) -> None:
    with pytest.raises(ValueError, match="would skip changes"):
        IncrementalLoad(spark, STOCK_LOAD, mart, safety_hours=-1)


def test_records_key_conflicts_and_always_inserts_null_key_rows(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    units = [
        unit(1),
        unit(2),
        unit(3, change_ts=at(12, 11)),
        unit(4, owner=None),
        unit(5, owner=None),
    ]
    load = IncrementalLoad(spark, STOCK_LOAD, mart)
    results = load.replay(
        tables(item_master=ITEMS, stock_units=units), cutoffs=[at(20)]
    )
    assert [
        (run.taken, run.inserted, run.updated, run.set_aside) for run in results
    ] == [(5, 3, 0, 2), (5, 2, 1, 2)]
    assert_rows(
        load.fact.read(), "stock_id first_run", (2, 1), (4, 1), (5, 1), (4, 2), (5, 2)
    )
    assert_rows(load.conflicts.read(), "stock_id run", (1, 1), (3, 1), (1, 2), (3, 2))


def test_conflicting_rows_are_staged_once_and_stored_once(
    spark: SparkSession,
    tables: TablesFactory,
    mart: str,
    monkeypatch: pytest.MonkeyPatch,
) -> None:
    original_write = DataFrameWriter.parquet
    written_ids = []

    def write_and_record_ids(
        writer: DataFrameWriter, path: str, **options: str
    ) -> None:
        original_write(writer, path, **options)
        written_ids.extend(
            row["stock_id"]
            for row in pq.read_table(path).to_pylist()
            if "stock_id" in row
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_ids)
    result = IncrementalLoad(spark, STOCK_LOAD, mart).run(
        tables(item_master=ITEMS, stock_units=[unit(1), unit(2)])
    )
    assert (result.inserted, result.set_aside, sorted(written_ids)) == (
        1,
        1,
        [1, 1, 2, 2],
    )


def test_rejected_row_advances_watermark_without_replacing_valid_row(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    source = tables(
        prep_headers=[header(2)],
        prep_lines=[line(1, 2), line(2, 2, owner="LONG", change_ts=at(13))],
        order_lines=[order_line()],
        shipments=[shipment(1, 2)],
    )
    load = IncrementalLoad(spark, BILLING_LOAD_BY_CODE, mart)
    assert load.run(source).mark_after == at(13)
    assert_rows(load.fact.read(), "owner", ("GUG",))
    assert_rows(load.rejects.read(), "owner reason run", ("LONG", "owner: LENGTH", 1))


def test_rejects_overlong_carrier_without_failing_load(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    source = tables(
        prep_headers=[header(2), header(3, order_ref="O2"), header(4, order_ref=None)],
        prep_lines=[line(2, 2), line(3, 3), line(4, 4)],
        shipments=[order_shipment(1, erp_carrier="0000555555")],
        item_master=ITEMS,
    )
    load = IncrementalLoad(spark, OUTBOUND_LOAD, mart)
    load.run(source)
    assert_rows(load.fact.read(), "prep_no customs_area", (3, "EXTRA"))
    assert_rows(
        load.rejects.read(),
        "prep_no reason",
        (2, "erp_carrier: LENGTH"),
        (4, "fact_key: NULL"),
    )


def test_single_line_change_recomputes_full_aggregate(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    other_tables = {
        "prep_headers": [header(2)],
        "order_lines": [order_line(qty=20)],
        "shipments": [shipment(1, 2)],
    }
    load = IncrementalLoad(spark, BILLING_LOAD, mart)
    load.run(
        tables(prep_lines=[line(1, 2, change_ts=at(1)), line(2, 2)], **other_tables)
    )
    load.run(
        tables(
            prep_lines=[
                line(1, 2, change_ts=at(1)),
                line(2, 2, picked_qty=1, change_ts=at(20)),
            ],
            **other_tables,
        )
    )
    assert_rows(load.fact.read(), "quantity_fix first_run last_run", (6, 1, 2))


def test_announced_row_is_updated_when_goods_are_received(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    announcements = [announcement(support=None, change_ts=at(1))]
    load = IncrementalLoad(spark, INBOUND_LOAD, mart)
    load.run(tables(expected_inbound=announcements))
    load.run(
        tables(
            expected_inbound=announcements,
            receipts=[receipt(1)],
            stock_movements=[movement(1, support=None)],
        )
    )
    assert_rows(
        load.fact.read(),
        "forecast_qty actual_qty quality first_run last_run",
        (10, 10, "1ST", 1, 2),
    )


@pytest.mark.parametrize("stop", ["before the mark", "while writing"])
def test_retry_completes_crashed_run(
    spark: SparkSession, tables: TablesFactory, mart: str, stop: str
) -> None:
    IncrementalLoad(spark, STOCK_LOAD, mart).run(
        tables(item_master=ITEMS, stock_units=[unit(1, change_ts=at(1))])
    )
    source = tables(
        item_master=ITEMS, stock_units=[unit(2), unit(3), unit(4, owner=None)]
    )

    failing_load = IncrementalLoad(spark, STOCK_LOAD, mart)
    if stop == "before the mark":
        failing_load.control = CrashBeforeWatermark(spark, mart)
    else:
        failing_load.fact = CrashDuringWrite(
            spark, failing_load.fact.path, failing_load.fact.layout
        )
    with pytest.raises(SimulatedCrash):
        failing_load.run(source)

    load = IncrementalLoad(spark, STOCK_LOAD, mart)
    assert load.control.state("stock_load") == LoadState(at(1), 1)
    assert_rows(
        load.fact.read(),
        "stock_id",
        *([(3,), (4,)] if stop == "before the mark" else [(1,)]),
    )

    assert load.run(source) == RunResult(
        "stock_load", 2, at(1), NOON, taken=3, inserted=1, updated=1, set_aside=1
    )
    assert_rows(load.fact.read(), "stock_id first_run last_run", (3, 1, 2), (4, 2, 2))
    assert_rows(load.conflicts.read(), "stock_id run", (2, 2))


def test_restart_does_not_skip_rows_arriving_after_crash(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    failing_load = IncrementalLoad(spark, STOCK_LOAD, mart)
    failing_load.control = CrashBeforeWatermark(spark, mart)
    with pytest.raises(SimulatedCrash):
        failing_load.run(tables(item_master=ITEMS, stock_units=[unit(1)]))

    load = IncrementalLoad(spark, STOCK_LOAD, mart)
    updated_source = tables(
        item_master=ITEMS, stock_units=[unit(1), unit(2, aisle="2S", change_ts=at(25))]
    )
    assert [load.run(updated_source).mark_after for _ in range(2)] == [NOON, at(25)]
    assert_rows(load.fact.read(), "stock_id", (1,), (2,))


def test_outbound_load_detects_each_change_type(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    def make_overrides(prep: int, changed_prep: int) -> dict:
        return {
            "change_ts": at(25) if prep == changed_prep else at(1),
            "order_ref": f"O{prep}",
        }

    preps = range(1, 8)
    transmissions = [{"prep_code": "25000000006", "sent_ts": at(25)}]
    source = tables(
        prep_headers=[header(prep, **make_overrides(prep, 1)) for prep in preps],
        prep_lines=[line(prep, prep, **make_overrides(prep, 2)) for prep in preps],
        shipments=[
            *(
                shipment(prep, prep, **make_overrides(prep, 3) | {"order_ref": None})
                for prep in preps
            ),
            *(order_shipment(10 + prep, **make_overrides(prep, 4)) for prep in preps),
            shipment(99, 99, order_ref="O6", transmissions=transmissions),
        ],
        stock_units=[
            unit(prep, line_no=prep, stock_type="900", **make_overrides(prep, 5))
            for prep in preps
        ],
        item_master=ITEMS,
    )
    assert_rows(
        load_from_watermark(at(20), spark, OUTBOUND_LOAD, source, mart),
        "prep_no",
        *zip(preps[:-1]),
    )


def test_inbound_load_detects_each_change_type(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    source = tables(
        expected_inbound=[
            announcement(support="announced", change_ts=at(25)),
            announcement(support="moved"),
        ],
        stock_movements=[
            movement(1, support="announced"),
            movement(2, support="moved", change_ts=at(25)),
            movement(3, support="validated", receipt_no=2),
            movement(4, support="unchanged"),
        ],
        receipts=[receipt(1), receipt(2, change_ts=at(25))],
    )
    fact_df = load_from_watermark(at(20), spark, INBOUND_LOAD, source, mart)
    assert_rows(
        fact_df,
        "support forecast_qty actual_qty",
        ("announced", 10, 10),
        ("moved", 10, 10),
        ("validated", 0, 10),
    )


def test_failed_load_keeps_watermark_and_does_not_block_other_loads(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    replica = Replica.of(spark, tables(item_master=ITEMS, stock_units=[unit(1)]))
    invalid_replica = replica.replacing(stock_units=replica["stock_units"].drop("qty"))
    with pytest.raises(ExceptionGroup, match="failed loads: stock_load"):
        refresh(
            spark, invalid_replica, mart=mart, loads=["stock_load", "item_master_load"]
        )
    assert_rows(
        ControlTable(spark, mart).table.read(),
        "load_name mark",
        ("item_master_load", NOON),
    )

    report_df = refresh(
        spark, replica, mart=mart, loads=["stock_load", "item_master_load"]
    )
    assert_rows(
        report_df,
        "load_name run inserted updated",
        ("stock_load", 1, 1, 0),
        ("item_master_load", 2, 0, 1),
    )
    assert RunLog(spark, mart).table.read().count() == 3


def test_rejects_unknown_load_before_running_any_load(
    spark: SparkSession, empty: str, mart: str
) -> None:
    with pytest.raises(ValueError, match=r"unknown loads \['stok_load'\]"):
        refresh(spark, empty, mart=mart, loads=["item_master_load", "stok_load"])
    assert not Path(mart).exists()


def test_sync_detects_late_rows_cancellations_new_children_and_new_brands(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    preps = range(1, 6)
    source_rows = {
        "prep_headers": [
            header(1, mother_no=None),
            *(header(prep, mother_no=9) for prep in preps[1:]),
        ],
        "prep_lines": [
            line(prep, prep, sku="8004" if prep == 4 else "8001") for prep in preps
        ],
        "order_lines": [
            order_line(),
            order_line(prep_no=9),
            order_line(prep_no=9, sku="8004"),
        ],
        "shipments": [shipment(prep, prep) for prep in preps],
        "item_master": [item(), item("9999", landed_ts=at(10))],
    }
    columns = "prep_no quantity_pre brand"
    fact = sync_billing(spark, tables(**source_rows), mart)
    assert_rows(
        fact.read(), columns, (2, 5, "GG"), (3, 5, "GG"), (4, 5, None), (5, 5, "GG")
    )

    source_rows["prep_headers"].append(header(6, landed_ts=at(20)))
    source_rows["prep_headers"][1] = header(
        2, mother_no=9, closed_flag="1", landed_ts=at(20)
    )
    source_rows["prep_lines"].append(line(30, 3, change_ts=at(1), landed_ts=at(20)))
    source_rows["item_master"].append(item("8004", brand_code="13", landed_ts=at(20)))
    sync_billing(spark, tables(**source_rows), mart)
    assert_rows(
        fact.read(), columns, (1, 5, "GG"), (3, 10, "GG"), (4, 5, "BV"), (5, 5, "GG")
    )


@pytest.mark.parametrize(
    ("table", "moved"),
    [
        ("prep_lines", line(1, 2)),
        ("prep_headers", header(2, mother_no=9)),
        ("prep_headers", header(2, mother_no=None)),
        ("order_lines", order_line(order_ref="O2")),
        ("shipments", shipment(1, 3)),
    ],
    ids=["line", "only child", "child set free", "order line", "shipment"],
)
def test_sync_rebuilds_previous_prep_when_row_is_reassigned(
    spark: SparkSession, tables: TablesFactory, mart: str, table: str, moved: dict
) -> None:
    source_rows = {
        "prep_headers": [header(2), header(1, mother_no=None)],
        "prep_lines": [line(1, 1), line(2, 2)],
        "order_lines": [order_line()],
        "shipments": [shipment(1, 1), shipment(2, 2)],
        "item_master": [item("9999", landed_ts=at(10))],
    }
    assert_rows(
        sync_billing(spark, tables(**source_rows), mart).read(),
        "prep_no quantity_fix",
        (1, 3),
        (2, 3),
    )
    source_rows[table][0] = moved | {"landed_ts": at(20)}
    source = tables(**source_rows)
    synced_rows = sync_billing(spark, source, mart).read().collect()
    assert_same_rows(synced_rows, billing_rows(spark, source).collect())
    assert 1 not in [row["prep_no"] for row in synced_rows]


def test_backfill_clears_stale_partitions_preserves_other_files_and_is_idempotent(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    repacked = shipment(9, 2, packed_ts=at(14), landed_ts=at(25))
    source = tables(
        prep_headers=[header(2), header(3), header(4)],
        prep_lines=[line(2, 2), line(3, 3), line(4, 4)],
        order_lines=[order_line()],
        shipments=[
            shipment(2, 2),
            repacked,
            shipment(3, 3, packed_ts=at(2)),
            shipment(4, 4, packed_ts=None),
        ],
    )
    days = DayRange(date(2025, 8, 12), date(2025, 8, 14))
    expected = [
        (2, date(2025, 8, 14), True),
        (3, date(2025, 8, 2), False),
        (4, None, False),
    ]
    backfilled_df = billing_fact_backfill(spark, source, days=days, target=mart)
    assert_rows(backfilled_df, "prep_no activity_date backfilled", *expected)

    fact = Table.open(spark, mart)
    unaffected_files = {
        path
        for path in fact.read().inputFiles()
        if "=2025-08-02" in path or "=__HIVE" in path
    }
    rebuild_billing_days(spark, source, target=mart, days=days)
    assert_rows(fact.read(), "prep_no activity_date backfilled", *expected)
    assert len(unaffected_files) == 2 and unaffected_files < set(
        fact.read().inputFiles()
    )


def test_status_upsert_overwrites_with_nulls_but_preserves_route(
    spark: SparkSession, tables: TablesFactory
) -> None:
    initial_batch = [
        shipment(5, 1, invoice_code="I1", route="OLD"),
        shipment(6, 2, invoice_code="I2"),
    ]
    later_batch = [
        shipment(1, 1, route="NEW", landed_ts=at(25)),
        shipment(2, 3, route="NEW", landed_ts=at(25)),
    ]
    assert_rows(
        shipment_status_upsert(spark, tables(shipments=initial_batch + later_batch)),
        "prep_no shipment_id invoice_code route action",
        (1, 1, None, "OLD", "UPDATED"),
        (2, 6, "I2", None, "KEPT"),
        (3, 2, None, "NEW", "INSERTED"),
    )


def test_deletions_decrement_or_soft_delete_totals_idempotently(
    spark: SparkSession, tables: TablesFactory, mart: str
) -> None:
    lines = [
        line(1, 1),
        line(2, 2),
        line(3, 2, deleted_ts=at(13)),
        line(4, 3, sku=None, deleted_ts=at(14)),
    ]
    source = tables(prep_lines=lines)
    columns = "prep_no lines picked_qty is_deleted deleted_at"
    expected = [(1, 1, 5, "0", None), (2, 1, 5, "0", at(13)), (3, 1, 5, "1", at(14))]
    assert_rows(prep_totals_soft_delete(spark, source, target=mart), columns, *expected)

    totals = Table.open(spark, mart)
    apply_deletions(totals, Replica.of(spark, source)["prep_lines"])
    assert_rows(totals.read(), columns, *expected)

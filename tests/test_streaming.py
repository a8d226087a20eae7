"""Test that streaming output is independent of row arrival order and of when a job is stopped."""

from __future__ import annotations

import random
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from dockmart import Table
from dockmart.jobs import STREAMS
from dockmart.plans.yard.timeline import AT_GATE, GONE
from dockmart.storage.files import Folder
from dockmart.streaming.job import (
    STATE_STORES_SETTING,
    StreamJob,
    get_state_store_count,
)
from tests.support import Rows, TablesFactory, assert_rows, settings, write_rows
from tests.warehouse import (
    NOON,
    announcement,
    at,
    header,
    line,
    movement,
    order_line,
    shipment,
    unit,
    yard_event,
)


class StreamJobHarness:
    """Test harness that runs a streaming job with its own input directory and output table."""

    def __init__(
        self, spark: SparkSession, job: StreamJob, source: str, folder: Path
    ) -> None:
        self.spark = spark
        self.job = job
        self.folder = folder
        self.places = (source, str(folder / "feed"), str(folder / "table"))

    def drop(self, **rows: Rows) -> None:
        """Atomically add one Parquet file to each of the job's input feeds."""
        for table in self.job.feeds:
            staging_path = self.folder / "feed" / table / ".arriving"
            write_rows(staging_path, table, rows.get(table, []))
            staging_path.rename(staging_path.with_name(f"{uuid4().hex}.parquet"))

    def deliver(self, **rows: Rows) -> DataFrame:
        """Write ``rows`` to the feeds, resume the job to process them, and return the output table."""
        self.drop(**rows)
        self.job.run(self.spark, *self.places)
        return self.read()

    def read(self, subpath: str = "") -> DataFrame:
        """Read the output table, or the table nested under it at ``subpath``."""
        return Table.open(self.spark, str(self.folder / "table" / subpath)).read()


@contextmanager
def crash_after_next_change() -> Iterator[None]:
    """Fail a micro-batch between the table commit and the checkpoint commit, forcing Spark to replay it."""
    original_create_text = Folder.create_text

    def create_and_crash(folder: Folder, name: str, text: str) -> None:
        original_create_text(folder, name, text)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Folder, "create_text", create_and_crash)
        yield


def test_stock_upsert_ignores_stale_updates_and_quarantines_invalid_rows_once(
    spark: SparkSession, empty: str, tmp_path: Path
) -> None:
    harness = StreamJobHarness(spark, STREAMS["stock_upsert"], empty, tmp_path)
    harness.deliver(stock_units=[unit(1, qty=None), unit(2, change_ts=None)])
    with crash_after_next_change():
        harness.deliver(stock_units=[unit(3, change_ts=at(1)), unit(4, loc3=None)])
    assert_rows(harness.deliver(), "stock_id qty", (1, None))
    assert_rows(harness.read("quarantine"), "stock_id", (2,), (4,))


def test_hourly_throughput_counts_late_and_duplicate_movements_exactly_once(
    spark: SparkSession, empty: str, tmp_path: Path
) -> None:
    harness = StreamJobHarness(spark, STREAMS["hourly_throughput"], empty, tmp_path)
    harness.deliver(
        stock_movements=[
            movement(1),
            movement(2, moved_yy=30),
            movement(3, moved_hms=240000),
        ]
    )
    throughput_df = harness.deliver(
        stock_movements=[movement(1), movement(4, sign="-", qty=3)]
    )
    assert_rows(
        throughput_df,
        "hour_start movements net_qty",
        (NOON, 2, 7),
        (NOON.replace(year=2030), 1, 10),
    )
    assert_rows(harness.read("quarantine"), "movement_id", (3,))


def test_inbound_matching_handles_late_announcement(
    spark: SparkSession, empty: str, tmp_path: Path
) -> None:
    harness = StreamJobHarness(spark, STREAMS["inbound_matching"], empty, tmp_path)
    assert_rows(
        harness.deliver(stock_movements=[movement(1)]), "status", ("UNANNOUNCED",)
    )
    assert_rows(
        harness.deliver(expected_inbound=[announcement()]), "status", ("MATCHED",)
    )


def test_shipment_update_deletes_billing_and_stale_update_does_not_restore_it(
    spark: SparkSession, tables: TablesFactory, tmp_path: Path
) -> None:
    source = tables(
        prep_headers=[header(2)], prep_lines=[line(1, 2)], order_lines=[order_line()]
    )
    harness = StreamJobHarness(spark, STREAMS["billing_refresh"], source, tmp_path)
    assert harness.deliver(shipments=[shipment(1, 2)]).count() == 1
    assert harness.deliver(shipments=[shipment(3, 2, packed_flag=0)]).isEmpty()
    assert harness.deliver(shipments=[shipment(2, 2)]).isEmpty()


def test_late_arrival_event_does_not_revert_departed_status(
    spark: SparkSession, empty: str, tmp_path: Path
) -> None:
    harness = StreamJobHarness(spark, STREAMS["yard_status"], empty, tmp_path)
    harness.deliver(yard_history=[yard_event("A1", GONE, at(12, 9))])
    assert_rows(
        harness.deliver(yard_history=[yard_event("A1", AT_GATE, at(12, 8))]),
        "gate_in stage",
        (at(12, 8), "GONE"),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_running_stream_picks_up_new_files_in_feed_and_static_tables(
    spark: SparkSession, tmp_path: Path
) -> None:
    source = tmp_path / "source"
    harness = StreamJobHarness(spark, STREAMS["billing_refresh"], str(source), tmp_path)

    def write_packed_prep(prep_no: int) -> None:
        rows = {
            "prep_headers": [header(prep_no)],
            "prep_lines": [line(prep_no, prep_no)],
            "order_lines": [order_line()],
        }
        for table in (*rows, "item_master", "code_lists"):
            write_rows(
                source / f"{table}.parquet" / f"{prep_no}.parquet",
                table,
                rows.get(table, []),
            )
        harness.drop(shipments=[shipment(prep_no, prep_no)])

    write_packed_prep(2)
    [query] = harness.job.start(spark, *harness.places, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_packed_prep(3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(harness.read(), "prep_no", (2,), (3,))


@pytest.mark.parametrize(
    ("named", "stores"), [({}, 2), ({STATE_STORES_SETTING: "3"}, 3)]
)
def test_state_store_count_is_independent_of_shuffle_partitions(
    spark: SparkSession,
    empty: str,
    tmp_path: Path,
    monkeypatch: pytest.MonkeyPatch,
    named: dict,
    stores: int,
) -> None:
    monkeypatch.setattr("dockmart.streaming.job.MOST_STATE_STORES", 2)
    harness = StreamJobHarness(spark, STREAMS["hourly_throughput"], empty, tmp_path)
    with settings(spark, {"spark.sql.shuffle.partitions": "12", **named}):
        assert_rows(
            harness.deliver(stock_movements=[movement(1), movement(2), movement(1)]),
            "movements",
            (2,),
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "12"
    assert (
        len(list(tmp_path.glob("table/checkpoints/figures/state/0/[0-9]*"))) == stores
    )


@pytest.mark.parametrize(
    ("master", "cores", "stores"),
    [("local[2]", 2, 2), ("yarn", 2, 64), ("yarn", 4000, 256)],
)
def test_state_store_count_is_clamped_on_clusters(
    master: str, cores: int, stores: int
) -> None:
    spark_stub = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, defaultParallelism=cores)
    )
    assert get_state_store_count(spark_stub) == stores

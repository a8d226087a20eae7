"""Crash recovery check: inject failures at a load's two most critical points and verify that it restarts safely.

Run it once on any new storage backend, since safe restarts depend on the file system's rename semantics.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from dockmart.defaults import REPLAY_CUTOFFS
from dockmart.loading.incremental import IncrementalLoad
from dockmart.loading.specs import STOCK_LOAD
from dockmart.sources.replica import Replica, Source
from dockmart.storage.control import ControlTable, LoadState
from dockmart.storage.table import Table
from dockmart.storage.workspace import new_working_path

log = logging.getLogger(__name__)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a load."""


class CrashBeforeWatermark(ControlTable):
    """Control table that crashes after the fact is committed but before the watermark is saved."""

    def record(self, load_name: str, state: LoadState) -> None:
        raise SimulatedCrash(f"run {state.last_run} stopped before it stored its mark")


class CrashDuringWrite(Table):
    """Fact table that crashes after writing data files but before committing them."""

    def write_rows(self, df: DataFrame) -> str:
        raise SimulatedCrash(
            f"the run stopped before it published its write {super().write_rows(df)}"
        )


def stock_load_restart(
    spark: SparkSession, source: Source, *, mart: str | None = None
) -> DataFrame:
    """Replay the stock load, crashing and restarting its second and third runs, and return the fact.

    Each restart uses a new load instance with only the persisted state. The result matches an uninterrupted load.
    """
    mart = mart or new_working_path(spark, "mart")
    normal_load, watermark_crash_load, write_crash_load = (
        IncrementalLoad(spark, STOCK_LOAD, mart) for _ in range(3)
    )
    watermark_crash_load.control = CrashBeforeWatermark(spark, mart)
    write_crash_load.fact = CrashDuringWrite(
        spark, normal_load.fact.path, normal_load.fact.layout
    )

    for load, cutoff in zip(
        (normal_load, watermark_crash_load, write_crash_load),
        (*REPLAY_CUTOFFS, None),
        strict=True,
    ):
        snapshot = Replica.of(spark, source).landed_before(cutoff, STOCK_LOAD.feeds)
        try:
            load.run(snapshot)
        except SimulatedCrash as exc:
            log.info("%s; starting it again", exc)
            IncrementalLoad(spark, STOCK_LOAD, mart).run(snapshot)
    return normal_load.fact.read()

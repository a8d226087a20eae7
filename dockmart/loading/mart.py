"""Entry point for refreshing multiple fact tables in a mart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dockmart.defaults import REPLAY_CUTOFFS, SAFETY_HOURS
from dockmart.loading.incremental import IncrementalLoad
from dockmart.loading.specs import (
    BILLING_LOAD,
    ITEM_LOAD,
    LOADS,
    OUTBOUND_LOAD,
    STOCK_LOAD,
)
from dockmart.sources.replica import Source
from dockmart.storage.control import ControlTable, RunLog, RunResult
from dockmart.storage.workspace import new_working_path

CORE_LOADS = tuple(
    spec.name for spec in (BILLING_LOAD, OUTBOUND_LOAD, STOCK_LOAD, ITEM_LOAD)
)


def refresh(
    spark: SparkSession,
    source: Source,
    *,
    mart: str,
    loads: Sequence[str] = CORE_LOADS,
    safety_hours: int = SAFETY_HOURS,
    cutoffs: Sequence[datetime] = (),
    widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run the given ``loads`` on ``mart`` and return a report of each run. This is the job to schedule.

    Loads run concurrently and independently. A failed load leaves its fact and watermark unchanged; its error
    is raised after the other loads have finished and been recorded in the mart's run log. ``widths`` overrides
    the declared column widths.
    """
    if unknown := sorted(set(loads) - LOADS.keys()):
        raise ValueError(f"unknown loads {unknown}; choose from {sorted(LOADS)}")

    def run_load(name: str) -> list[RunResult]:
        return IncrementalLoad(
            spark, LOADS[name].widened(widths or {}), mart, safety_hours
        ).replay(source, cutoffs)

    ControlTable(spark, mart).table.create_if_missing()
    with ThreadPoolExecutor(max_workers=len(LOADS)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_load), name)
            for name in dict.fromkeys(loads)
        }

    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    report_df = RunLog(spark, mart).add(
        [
            result
            for name in futures
            if name not in errors
            for result in futures[name].result()
        ]
    )
    if errors:
        raise ExceptionGroup(
            f"failed loads: {', '.join(errors)}", list(errors.values())
        )
    return report_df


def mart_refresh(
    spark: SparkSession,
    source: Source,
    *,
    mart: str | None = None,
    loads: Sequence[str] = CORE_LOADS,
    safety_hours: int = SAFETY_HOURS,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Replay the billing, outbound, stock and item loads into one mart, and report each run."""
    mart = mart or new_working_path(spark, "mart")
    return refresh(
        spark,
        source,
        mart=mart,
        loads=loads,
        safety_hours=safety_hours,
        cutoffs=cutoffs,
    )

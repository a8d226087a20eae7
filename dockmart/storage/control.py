"""Load metadata for the mart: a control table with each load's high-water mark, and a run log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import astuple, dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockmart.functions.times import MIN_TIMESTAMP
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import Table

CONTROL_LAYOUT = Layout(
    (Field("load_name"), Field("mark", "timestamp_ntz"), Field("last_run", "int"))
)

RUNS_LAYOUT = Layout(
    (
        *columns("string", "refresh_id", "load_name"),
        Field("run", "int"),
        *columns("timestamp_ntz", "mark_before", "mark_after"),
        *columns("bigint", "taken", "inserted", "updated", "set_aside"),
    )
)


@dataclass(frozen=True)
class LoadState:
    """A load's progress: its high-water mark (the latest change processed) and last completed run."""

    mark: datetime = MIN_TIMESTAMP
    last_run: int = 0


@dataclass(frozen=True)
class RunResult:
    """Metrics for one run. Each input row (``taken``) counts as ``inserted``, ``updated`` or ``set_aside``."""

    load_name: str
    run: int
    mark_before: datetime
    mark_after: datetime
    taken: int = 0
    inserted: int = 0
    updated: int = 0
    set_aside: int = 0


class ControlTable:
    """Control table stored under the ``mart`` directory. Safe for concurrent use by different loads."""

    def __init__(self, spark: SparkSession, mart: str) -> None:
        self.table = Table(spark, f"{mart}/control", CONTROL_LAYOUT)

    def state(self, load_name: str) -> LoadState:
        """Return a load's stored state, or the initial state if it has never run."""
        row = self.table.read().filter(col("load_name") == load_name).first()
        return LoadState(row["mark"], row["last_run"]) if row else LoadState()

    def record(self, load_name: str, state: LoadState) -> None:
        """Upsert a load's state, leaving other loads unchanged."""
        state_df = CONTROL_LAYOUT.rows(self.table.spark, [(load_name, *astuple(state))])
        is_other_load = col("load_name") != load_name
        _retry_on_conflict(
            lambda: self.table.rewrite(
                lambda df: df.filter(is_other_load).union(state_df).coalesce(1)
            )
        )


class RunLog:
    """Log of run results from every refresh, stored under the ``mart`` directory for monitoring."""

    def __init__(self, spark: SparkSession, mart: str) -> None:
        self.table = Table(spark, f"{mart}/runs", RUNS_LAYOUT)

    def add(self, results: Sequence[RunResult]) -> DataFrame:
        """Append the ``results`` of one refresh and return the stored rows."""
        refresh_id = uuid4().hex
        results_df = RUNS_LAYOUT.rows(
            self.table.spark, [(refresh_id, *astuple(result)) for result in results]
        )
        _retry_on_conflict(lambda: self.table.append(results_df, batch=refresh_id))
        return (
            self.table.read().filter(col("refresh_id") == refresh_id).drop("refresh_id")
        )


def _retry_on_conflict(operation: Callable[[], None]) -> None:
    """Retry ``operation`` on write conflicts. A conflict means another writer committed, so progress is guaranteed."""
    while True:
        with suppress(FileExistsError):
            return operation()

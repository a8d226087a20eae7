"""Incremental load shared by all facts: filter by watermark, quarantine, deduplicate, upsert, advance the watermark."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
)

from dockmart.defaults import SAFETY_HOURS
from dockmart.functions.choices import all_not_null
from dockmart.functions.measures import count_distinct_if
from dockmart.functions.times import MIN_TIMESTAMP, NEVER_CHANGED, timestamp_ntz_literal
from dockmart.loading.selection import FilterValues, SelectionSpec
from dockmart.operators.merge import MergeRule
from dockmart.operators.quality import rejection_reason
from dockmart.operators.ranking import first_per_key
from dockmart.sources.replica import Replica, Source
from dockmart.storage.control import ControlTable, LoadState, RunResult
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import Table
from dockmart.storage.workspace import Stage, staging

log = logging.getLogger(__name__)


class NullKeyPolicy(Enum):
    """How to handle rows with a null in their merge key."""

    MATCH = "null equals null, as any other value would"
    INSERT_BEST = (
        "they compete within a run as if it did, but the winner is always inserted"
    )
    INSERT_ALL = "they match nothing, so every run that takes one inserts it again"


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for one incremental load.

    Attributes:
        name: the load's key in the control table and its directory in the mart.
        rows: builds the full fact, with the change timestamp in ``updated_ts``.
        layout: the target schema. Rows that violate its constraints are rejected, never truncated.
        key: the merge key.
        null_keys: how nulls in the merge key are handled.
        feeds: the source tables that a replay filters by landing time.
        tie_break: sort order for rows with the same key and change timestamp; ``None`` if the key is unique.
        rows_since: builds complete rows for only the keys that may have changed since a timestamp. It may return
            extra rows but must not miss any. It stages the changed keys so that Spark knows their size and can
            join them without shuffling full tables. If unset, each run builds and filters all ``rows``.
        selectable: the filters available for a targeted reload; ``None`` if reloads are not supported.
    """

    name: str
    rows: Callable[[SparkSession, Replica], DataFrame]
    layout: Layout
    key: Sequence[str]
    null_keys: NullKeyPolicy
    feeds: Sequence[str]
    tie_break: Callable[[], list[Column]] | None = None
    rows_since: Callable[[Replica, datetime, Stage], DataFrame] | None = None
    selectable: SelectionSpec | None = None

    def competes(self) -> Column:
        """Return a predicate for the rows that are subject to deduplication on the merge key."""
        if self.tie_break is None:
            return lit(False)
        return (
            all_not_null(self.key)
            if self.null_keys is NullKeyPolicy.INSERT_ALL
            else lit(True)
        )

    def widened(self, widths: Mapping[str, int]) -> LoadSpec:
        """Return a copy of this spec with the given column width overrides."""
        return replace(self, layout=self.layout.widened(**widths))


def lookback_interval(safety_hours: int) -> timedelta:
    """Return how far before its watermark a load starts reading."""
    if safety_hours < 0:
        raise ValueError(
            f"a negative overlap of {safety_hours} hours would skip changes"
        )
    return timedelta(hours=safety_hours)


class IncrementalLoad:
    """Incrementally loads one fact table into the ``mart`` directory.

    Alongside ``fact``, it stores rows dropped by deduplication (``conflicts``) and rows that failed validation
    (``rejects``). All state lives in these tables and the ``control`` table, so a run interrupted at any point
    can be recovered by rerunning it. The fact is committed together with the run number, which prevents a retry
    from merging twice. The new watermark is read from that commit, so it can never get ahead of the
    committed data.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: LoadSpec,
        mart: str,
        safety_hours: int = SAFETY_HOURS,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.overlap = lookback_interval(safety_hours)

        load_dir = f"{mart}/{spec.name}"
        audit_layout = spec.layout.plus(Field("run", "int")).unpartitioned()
        self.control = ControlTable(spark, mart)
        self.fact = Table(
            spark,
            f"{load_dir}/fact",
            spec.layout.plus(*columns("int", "first_run", "last_run")),
        )
        self.conflicts = Table(spark, f"{load_dir}/conflicts", audit_layout)
        self.rejects = Table(
            spark, f"{load_dir}/rejects", audit_layout.plus(Field("reason"))
        )

    def run(self, source: Source) -> RunResult:
        """Upsert the rows that changed since the watermark minus the lookback interval."""
        previous_state = self.control.state(self.spec.name)
        run = previous_state.last_run + 1
        self.fact.create_if_missing()
        if not self._has_published(run):
            with staging(self.spark) as stage:
                self._store(
                    self._slice(
                        Replica.of(self.spark, source),
                        previous_state.mark - self.overlap,
                        stage,
                    ),
                    run,
                    stage,
                )
        return self._finish(run, previous_state.mark)

    def reload(
        self,
        source: Source,
        selection: Mapping[str, FilterValues],
        run: int | None = None,
    ) -> RunResult:
        """Upsert the rows that match every filter in ``selection``, regardless of when they changed.

        The watermark is not advanced, and an empty selection loads nothing. A scheduler that retries should
        pass ``run``: repeating the latest run number is a no-op.
        """
        selection_spec = self._selectable()
        self.fact.create_if_missing()
        state = self.control.state(self.spec.name)
        if self._has_published(state.last_run + 1):
            state = LoadState(
                self._finish(state.last_run + 1, state.mark).mark_after,
                state.last_run + 1,
            )
        if run == state.last_run:
            return self._published(run, state.mark)
        if run not in (None, state.last_run + 1):
            raise ValueError(
                f"run {run} neither repeats nor follows run {state.last_run}"
            )
        with staging(self.spark) as stage:
            selected_df = selection_spec.rows(
                Replica.of(self.spark, source), selection, stage
            )
            self._store(selected_df, state.last_run + 1, stage, moves_mark=False)
        return self._finish(state.last_run + 1, state.mark)

    def rejected_preps(self) -> DataFrame:
        """Return the formatted prep numbers of quarantined rows, for use as a reload filter."""
        return self.rejects.read().select(self._selectable().filters["preps"].column)

    def replay(self, source: Source, cutoffs: Sequence[datetime]) -> list[RunResult]:
        """Run the load on the sources as of each cutoff, then once more on all the data."""
        replica = Replica.of(self.spark, source)
        return [
            self.run(replica.landed_before(cutoff, self.spec.feeds))
            for cutoff in (*cutoffs, None)
        ]

    def _selectable(self) -> SelectionSpec:
        if self.spec.selectable is None:
            raise ValueError(f"{self.spec.name} cannot be reloaded in part")
        return self.spec.selectable

    def _slice(self, replica: Replica, since: datetime, stage: Stage) -> DataFrame:
        spec = self.spec
        is_incremental = spec.rows_since is not None and since > NEVER_CHANGED
        df = (
            spec.rows_since(replica, since, stage)
            if is_incremental
            else spec.rows(self.spark, replica)
        )
        return df.filter(col("updated_ts") >= timestamp_ntz_literal(since))

    def _store(
        self, df: DataFrame, run: int, stage: Stage, moves_mark: bool = True
    ) -> None:
        """Route each row to the rejects, conflicts or fact table.

        The fact is written last, so its commit implies that the other two are committed. The batch is staged
        so that every step sees the same rows even if the sources change.
        """
        spec, is_valid = self.spec, col("reason") == ""
        metadata_cols = {
            "reason": rejection_reason(spec.layout),
            "_no": monotonically_increasing_id(),
        }
        batch_df = stage(
            df.withColumns(
                metadata_cols
                | dict.fromkeys(["run", "first_run", "last_run"], lit(run))
            )
        )
        needs_dedup = is_valid & spec.competes()
        stats = batch_df.agg(
            count("*").alias("taken"),
            count_if(~is_valid).alias("rejected"),
            (
                count_if(needs_dedup)
                - count_distinct_if(struct(*spec.key), needs_dedup)
            ).alias("beaten"),
            F.max("updated_ts").alias("newest"),
        ).first()

        upsert_df = batch_df.filter(is_valid)
        conflicts_df = None
        if stats.beaten:
            upsert_df, conflicts_df = _split_key_conflicts(
                upsert_df, needs_dedup, spec, stage
            )
        self.rejects.append(
            batch_df.filter(~is_valid) if stats.rejected else None, batch=run
        )
        self.conflicts.append(conflicts_df, batch=run)
        if stats.taken:
            self.fact.upsert(
                upsert_df,
                MergeRule(
                    spec.key,
                    keep=["first_run"],
                    nulls_match=spec.null_keys is NullKeyPolicy.MATCH,
                ),
                run=run,
                newest=(stats.newest if moves_mark else MIN_TIMESTAMP).isoformat(),
                taken=stats.taken,
                merged=stats.taken - stats.rejected - stats.beaten,
            )

    def _has_published(self, run: int) -> bool:
        return self.fact.version().notes.get("run") == run

    def _finish(self, run: int, watermark: datetime) -> RunResult:
        result = self._published(run, watermark)
        self.control.record(self.spec.name, LoadState(result.mark_after, run))
        log.info("%s", result)
        return result

    def _published(self, run: int, watermark: datetime) -> RunResult:
        """Build the result of ``run`` from the fact's commit metadata. An empty batch leaves no commit."""
        version = self.fact.version()
        metadata = version.notes
        if metadata.get("run") != run:
            return RunResult(
                self.spec.name, run, mark_before=watermark, mark_after=watermark
            )
        return RunResult(
            self.spec.name,
            run,
            mark_before=watermark,
            mark_after=max(watermark, datetime.fromisoformat(metadata["newest"])),
            taken=metadata["taken"],
            inserted=metadata["merged"] - version.matched_rows,
            updated=version.matched_rows,
            set_aside=metadata["taken"] - metadata["merged"],
        )


def _split_key_conflicts(
    df: DataFrame, needs_dedup: Column, spec: LoadSpec, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate ``df`` on the merge key and return the retained rows and the dropped duplicates.

    Ranking uses only the key and sort columns. Only the duplicates' row IDs are staged, since rewriting the full
    rows costs more than joining them. The full rows are shuffled only if there are many duplicates.
    """
    candidates_df = df.filter(needs_dedup)
    latest_df = first_per_key(
        candidates_df, spec.key, [desc("updated_ts"), *spec.tie_break()]
    )
    duplicate_ids_df = stage(
        candidates_df.join(latest_df, "_no", "left_anti").select("_no")
    )
    return df.join(duplicate_ids_df, "_no", "left_anti"), df.join(
        duplicate_ids_df, "_no", "left_semi"
    )

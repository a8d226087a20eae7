"""Jobs that each replay a single load over the landing history of its sources.

A job runs once for each of ``cutoffs``, reading only the data that had landed by then, and once more on all data.
It returns the stored fact, with the runs that inserted (``first_run``) and last updated (``last_run``) each
row. Pass ``cutoffs=()`` and an explicit ``mart`` for a single regular incremental run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockmart.defaults import REPLAY_CUTOFFS, SAFETY_HOURS
from dockmart.loading import specs
from dockmart.loading.incremental import IncrementalLoad, LoadSpec
from dockmart.plans.outbound.sink import REPORTING_LAYOUT
from dockmart.sources.replica import Source
from dockmart.storage.workspace import new_working_path


def vas_billing_load(
    spark: SparkSession,
    source: Source,
    *,
    mart: str | None = None,
    safety_hours: int = SAFETY_HOURS,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Load the billing fact, merging on prep, service and packing date.

    Rows are never deleted, so a prep whose packing date changes keeps its row for the old date.
    """
    return _replay_load(spark, source, specs.BILLING_LOAD, mart, safety_hours, cutoffs)


def vas_billing_load_by_code(
    spark: SparkSession,
    source: Source,
    *,
    mart: str | None = None,
    safety_hours: int = SAFETY_HOURS,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Load the narrow billing fact, merging on prep and service and rejecting rows that fail validation."""
    return _replay_load(
        spark, source, specs.BILLING_LOAD_BY_CODE, mart, safety_hours, cutoffs
    )


def outbound_load(
    spark: SparkSession,
    source: Source,
    *,
    mart: str | None = None,
    safety_hours: int = SAFETY_HOURS,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Load the outbound fact, merging on its hash key and rejecting rows that have no key or fail validation."""
    return _replay_load(spark, source, specs.OUTBOUND_LOAD, mart, safety_hours, cutoffs)


def outbound_report_load(
    spark: SparkSession,
    source: Source,
    *,
    mart: str | None = None,
    safety_hours: int = SAFETY_HOURS,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Merge outbound changes into the reporting table, which stores dates as strings, and return its main columns.

    Rows are selected and rejected as in the outbound load, except that comments are neither written nor validated.
    """
    report_df = _replay_load(
        spark, source, specs.OUTBOUND_REPORT_LOAD, mart, safety_hours, cutoffs
    )
    return report_df.select(
        *REPORTING_LAYOUT.names,
        *(
            "erp_order",
            "erp_carrier",
            "vas_flag",
            "planned_packing_date",
            "planned_packing_time",
        ),
        *(
            "latest_packing_date",
            "latest_packing_time",
            "pickup_date",
            "recalculated_pickup",
        ),
        *(
            "invoiced_at",
            "cancel_at",
            "transmitted_at",
            "gate_out",
            "comments",
            "first_run",
            "last_run",
        ),
    )


def inbound_load(
    spark: SparkSession,
    source: Source,
    *,
    mart: str | None = None,
    safety_hours: int = SAFETY_HOURS,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Load the inbound fact, merging on position so that an expected row is updated when its goods are received."""
    return _replay_load(spark, source, specs.INBOUND_LOAD, mart, safety_hours, cutoffs)


def stock_load(
    spark: SparkSession,
    source: Source,
    *,
    mart: str | None = None,
    safety_hours: int = SAFETY_HOURS,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Load the stock fact, keeping the latest unit per SKU, location, quality and owner."""
    return _replay_load(spark, source, specs.STOCK_LOAD, mart, safety_hours, cutoffs)


def item_master_load(
    spark: SparkSession,
    source: Source,
    *,
    mart: str | None = None,
    safety_hours: int = SAFETY_HOURS,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Load the item fact, merging on a hash key shared by all activities of a SKU."""
    return _replay_load(spark, source, specs.ITEM_LOAD, mart, safety_hours, cutoffs)


def _replay_load(
    spark: SparkSession,
    source: Source,
    spec: LoadSpec,
    mart: str | None,
    safety_hours: int,
    cutoffs: Sequence[datetime],
) -> DataFrame:
    load = IncrementalLoad(
        spark, spec, mart or new_working_path(spark, "mart"), safety_hours
    )
    load.replay(source, cutoffs)
    return load.fact.read()

"""Targeted reloads that backfill rows a fact's incremental load missed or rejected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockmart.defaults import (
    CORRECTED_COLUMN_WIDTHS,
    RELOAD_BRANDS,
    RELOAD_ORDERS,
    REPLAY_CUTOFFS,
)
from dockmart.loading.incremental import IncrementalLoad
from dockmart.loading.specs import LOADS, OUTBOUND_LOAD
from dockmart.plans.outbound.lines import QUANTITY_COLUMNS
from dockmart.sources.replica import Replica, Source
from dockmart.storage.control import RunLog
from dockmart.storage.workspace import new_working_path

_OUTPUT_COLUMNS = [
    *(
        "fact_key",
        "prep_year",
        "prep_no",
        "preparation_number",
        "brand",
        "erp_order",
        "erp_carrier",
        "customs_area",
    ),
    *(
        "hallmark_flag",
        "flow_description",
        "owner",
        "quality",
        "wave_code",
        *QUANTITY_COLUMNS,
        "cancelled_flag",
    ),
    *("planned_packing_date", "latest_packing_date", "pickup_date"),
    *(
        "packed_at",
        "shipped_at",
        "invoiced_at",
        "cancel_at",
        "transmitted_at",
        "gate_out",
    ),
    *(
        "shipping_request",
        "vas_code",
        "is_deleted",
        "updated_ts",
        "first_run",
        "last_run",
    ),
]


def reload(
    spark: SparkSession,
    source: Source,
    *,
    mart: str,
    load: str = OUTBOUND_LOAD.name,
    brands: Sequence[str] | None = None,
    orders: Sequence[str] | None = None,
    preps: Sequence[str] | None = None,
    services: Sequence[str] | None = None,
    rejected: bool = False,
    widths: Mapping[str, int] | None = None,
    run: int | None = None,
) -> DataFrame:
    """Reload selected rows of an outbound or billing fact without advancing its watermark, and report the run.

    Filters are combined with AND; with no filters, nothing is reloaded. ``preps`` takes formatted prep numbers,
    while ``rejected`` reads them from the load's quarantine table instead. ``widths`` overrides the declared
    column widths. A row that still fails validation is quarantined again, and its stored version is unchanged.
    """
    if load not in LOADS:
        raise ValueError(f"unknown load {load}; choose from {sorted(LOADS)}")
    if rejected and preps is not None:
        raise ValueError("name either preps or the rejected ones")
    loader = IncrementalLoad(spark, LOADS[load].widened(widths or {}), mart)
    selected_preps = loader.rejected_preps() if rejected else preps
    filters = {
        "brands": brands,
        "orders": orders,
        "preps": selected_preps,
        "services": services,
    }
    result = loader.reload(
        source,
        {name: values for name, values in filters.items() if values is not None},
        run,
    )
    return RunLog(spark, mart).add([result])


def outbound_targeted_reload(
    spark: SparkSession,
    source: Source,
    *,
    mart: str | None = None,
    brands: Sequence[str] = RELOAD_BRANDS,
    orders: Sequence[str] = RELOAD_ORDERS,
    widths: Mapping[str, int] = CORRECTED_COLUMN_WIDTHS,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Replay the outbound load, apply ``widths``, and reload ``brands``, then ``orders``, then the rejected preps.

    Returns the main columns of the stored fact, with the runs that inserted and last updated each row.
    """
    replica = Replica.of(spark, source)
    mart = mart or new_working_path(spark, "mart")
    IncrementalLoad(spark, OUTBOUND_LOAD, mart).replay(replica, cutoffs)
    widened_load = IncrementalLoad(spark, OUTBOUND_LOAD.widened(widths), mart)
    for selection in (
        {"brands": brands},
        {"orders": orders},
        {"preps": widened_load.rejected_preps()},
    ):
        widened_load.reload(replica, selection)
    return widened_load.fact.read().select(_OUTPUT_COLUMNS)

"""Appointment milestones, aggregated from the yard's state history in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dockmart.defaults import OWN_YARD
from dockmart.domain import Yard
from dockmart.functions.measures import value_if
from dockmart.operators.joins import lookup_join
from dockmart.plans.entities import get_code_list
from dockmart.sources.replica import Replica, Source

# Codes for the state column, and for the status column while a truck is at a bay.
AT_GATE, AT_BAY, GONE = 20, 60, 99
DOCKED, RELEASED = 3, 11

# Placeholder shared by all trucks that arrive without an appointment.
WALK_IN = "WALK-IN"

MILESTONE_COLUMNS = ["gate_in", "bay_in", "bay_out", "gate_out"]


def yard_timeline(
    spark: SparkSession, source: Source, *, yard: Yard = OWN_YARD
) -> DataFrame:
    """Return one row per appointment with its gate-in, bay-in, bay-out and gate-out times, plate and dock.

    Events can be duplicated or out of order, so each column is aggregated independently and not corrected.
    """
    replica = Replica.of(spark, source)
    events = with_dock(
        filter_appointment_events(replica["yard_history"], yard), replica["code_lists"]
    )
    timeline = events.groupBy("appointment").agg(
        *gate_time_aggregates(),
        *bay_time_aggregates(),
        F.max(value_if("plate", col("state") == AT_GATE)).alias("plate"),
        F.min(value_if("dock_label", _is_bay_event(DOCKED))).alias("dock"),
    )
    return timeline.select(
        "appointment", "gate_in", "plate", "bay_in", "dock", "bay_out", "gate_out"
    )


def filter_appointment_events(history: DataFrame, yard: Yard) -> DataFrame:
    """Return the events for ``yard`` that have a non-null appointment."""
    return yard.rows(history).filter(col("appointment").isNotNull())


def with_dock(events: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add ``known_dock`` and ``dock_label`` to ``events`` from the dock code list."""
    docks = get_code_list(code_lists, "DOCK").groupBy(col("code").alias("dock"))
    return lookup_join(
        events,
        docks.agg(F.min("label").alias("dock_label"), lit(True).alias("known_dock")),
        ["dock"],
    )


def gate_time_aggregates() -> list[Column]:
    """Return aggregates for an appointment's first arrival (``gate_in``) and first departure (``gate_out``)."""
    return [
        F.min(value_if("arrival_ts", col("state") == AT_GATE)).alias("gate_in"),
        F.min(value_if("departure_ts", col("state") == GONE)).alias("gate_out"),
    ]


def bay_time_aggregates() -> list[Column]:
    """Return aggregates for the first docking (``bay_in``) and first release (``bay_out``) at a known dock."""
    return [
        F.min(value_if("event_ts", _is_bay_event(DOCKED))).alias("bay_in"),
        F.min(value_if("event_ts", _is_bay_event(RELEASED))).alias("bay_out"),
    ]


def _is_bay_event(status: int) -> Column:
    return (col("state") == AT_BAY) & col("known_dock") & (col("status") == status)

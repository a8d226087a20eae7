"""Track the current status of each truck from the stream of yard events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from dockmart.defaults import OWN_YARD
from dockmart.functions.choices import classify
from dockmart.plans.yard.timeline import (
    MILESTONE_COLUMNS,
    filter_appointment_events,
    bay_time_aggregates,
    gate_time_aggregates,
    with_dock,
)
from dockmart.sources.replica import Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import Table
from dockmart.streaming.job import StreamInputs, StreamJob, build_upsert_writer

# Maps each stage to the milestone column that marks its start, latest stage first.
STAGES = {
    "GONE": "gate_out",
    "RELEASED": "bay_out",
    "AT_BAY": "bay_in",
    "IN_YARD": "gate_in",
}

STATUS_LAYOUT = Layout(
    (
        Field("appointment"),
        *columns("timestamp_ntz", *MILESTONE_COLUMNS),
        Field("stage"),
    )
)


def _build_writers(inputs: StreamInputs, status: Table) -> dict[str, DataStreamWriter]:
    """Build the yard status writer.

    The state holds four minimum timestamps per appointment, so it stays correct with duplicate or late events.
    """
    events = with_dock(
        filter_appointment_events(inputs.streams["yard_history"], OWN_YARD),
        inputs.static()["code_lists"],
    )
    stage = classify(
        {name: col(milestone).isNotNull() for name, milestone in STAGES.items()},
        "EXPECTED",
    )
    trucks = (
        events.groupBy("appointment")
        .agg(*gate_time_aggregates(), *bay_time_aggregates())
        .withColumn("stage", stage)
    )
    return {"status": build_upsert_writer(trucks, status, ["appointment"])}


YARD_STREAM = StreamJob("yard_status", ["yard_history"], STATUS_LAYOUT, _build_writers)


def stream_yard_status(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the yard history into a table of each truck's milestones and current stage."""
    return YARD_STREAM.replay(spark, source)

"""Aggregate hourly movement counts and net quantities from the stock movement stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from dockmart.domain import SITE_KEY
from dockmart.functions.measures import signed_quantity, sum_if
from dockmart.functions.times import hour_start
from dockmart.plans.entities import MOVEMENT_TIME
from dockmart.sources.replica import Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import Table
from dockmart.streaming.job import (
    StreamInputs,
    StreamJob,
    quarantine,
    build_upsert_writer,
)

_HOURLY_KEY = ["hour_start", *SITE_KEY, "move_type"]

HOURLY_LAYOUT = Layout(
    (
        Field("hour_start", "timestamp_ntz"),
        *columns("string", *SITE_KEY, "move_type"),
        *columns("bigint", "movements", "net_qty"),
    )
)


def _build_writers(inputs: StreamInputs, figures: Table) -> dict[str, DataStreamWriter]:
    """Build the hourly metrics and quarantine writers.

    Duplicates can arrive arbitrarily late, so the deduplication state never expires. It holds only movement IDs.
    """
    movements = inputs.streams["stock_movements"]
    moved_at = MOVEMENT_TIME.time()
    hourly_df = (
        movements.filter(moved_at.isNotNull())
        .select(
            "movement_id",
            hour_start(moved_at).alias("hour_start"),
            *SITE_KEY,
            "move_type",
            signed_quantity().alias("net"),
        )
        .dropDuplicates(["movement_id"])
        .groupBy(*_HOURLY_KEY)
        .agg(count("*").alias("movements"), sum_if("net").alias("net_qty"))
    )
    missing_time_df = movements.filter(moved_at.isNull())
    return {
        "figures": build_upsert_writer(hourly_df, figures, _HOURLY_KEY),
        "quarantine": missing_time_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: quarantine(batch_df, figures, batch_id)
        ),
    }


THROUGHPUT_STREAM = StreamJob(
    "hourly_throughput", ["stock_movements"], HOURLY_LAYOUT, _build_writers
)


def stream_hourly_throughput(spark: SparkSession, source: Source) -> DataFrame:
    """Stream stock movements into hourly metrics per site and movement type, deduplicating redelivered rows."""
    return THROUGHPUT_STREAM.replay(spark, source)

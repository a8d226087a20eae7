"""Sessionize each worker's movements into continuous work sessions (spells) for staff planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lag, try_divide

from dockmart.domain import RECEIVED
from dockmart.functions.choices import null_as_false
from dockmart.functions.measures import (
    count_distinct_if,
    value_if,
    signed_quantity,
    sum_if,
)
from dockmart.functions.times import (
    MIN_TIMESTAMP,
    seconds_between,
    timestamp_ntz_literal,
)
from dockmart.operators.joins import lookup_join
from dockmart.plans.entities import MOVEMENT_TIME, deduplicate_movements
from dockmart.plans.productivity.activities import (
    PACKING_MOVE_TYPES,
    PUT_AWAY,
    TRANSFER,
)
from dockmart.sources.replica import Replica, Source

PICKING_MOVE_TYPE = "300"


def work_spell_productivity(
    spark: SparkSession, source: Source, *, break_minutes: int = 30
) -> DataFrame:
    """Split each badge's movements into sessions at gaps longer than ``break_minutes`` and aggregate each session.

    Such a gap cannot occur within a time bucket of ``break_minutes``, so sessions are derived from each bucket's
    first and last timestamps. For a high-volume badge, the window sorts one row per bucket instead of every movement.
    """
    if break_minutes < 1:
        raise ValueError("a break lasts at least a minute")
    max_gap_seconds = 60 * break_minutes
    moved_at = col("moved_at")
    move_type = col("move_type")
    timestamped_movements = Replica.of(spark, source)["stock_movements"].withColumn(
        "moved_at", MOVEMENT_TIME.time()
    )
    movements = timestamped_movements.dropna(subset=["badge", "moved_at"]).withColumn(
        "slot",
        floor(
            seconds_between(timestamp_ntz_literal(MIN_TIMESTAMP), moved_at).cast(
                "double"
            )
            / max_gap_seconds
        ),
    )

    badge_window = Window.partitionBy("badge").orderBy("slot")
    continues_session = (
        seconds_between(lag(F.max(moved_at)).over(badge_window), F.min(moved_at))
        <= max_gap_seconds
    )
    time_buckets = movements.groupBy("badge", "slot").agg(
        (~null_as_false(continues_session)).alias("begins")
    )
    sessions = time_buckets.select(
        "badge", "slot", count_if("begins").over(badge_window).alias("spell_no")
    )

    piece_columns = {
        "received_pieces": value_if("qty", move_type == RECEIVED),
        "picked_pieces": value_if("qty", move_type == PICKING_MOVE_TYPE),
        "packed_pieces": value_if(
            signed_quantity(), move_type.isin(PACKING_MOVE_TYPES)
        ),
    }
    moved_support = value_if(
        "support", move_type.isin(PUT_AWAY, TRANSFER) & (col("done_flag") == "1")
    ).alias("carried")
    unique_movements = deduplicate_movements(
        movements.withColumns(piece_columns),
        "badge",
        "slot",
        "moved_at",
        moved_support,
        *piece_columns,
    )
    duration_hours = (
        seconds_between(col("started_at"), col("ended_at")).cast("double") / 3600
    )
    return (
        lookup_join(unique_movements, sessions, ["badge", "slot"], "inner")
        .groupBy("badge", "spell_no")
        .agg(
            F.min(moved_at).alias("started_at"),
            F.max(moved_at).alias("ended_at"),
            count("*").alias("movements"),
            *(sum_if(name).alias(name) for name in piece_columns),
            count_distinct_if("carried").alias("supports_moved"),
        )
        .withColumn("movements_per_hour", try_divide("movements", duration_hours))
    )

"""Approximate distinct counts of supports and items handled, computed from mergeable daily sketches.

Exact distinct counts are not additive across days, so each period would need another scan of the journal.
HyperLogLog sketches can be merged: the journal is scanned once, and any period is the union of its daily sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from dockmart.domain import SITE_KEY
from dockmart.functions.measures import value_if
from dockmart.functions.times import week_start
from dockmart.plans.entities import MOVEMENT_TIME
from dockmart.sources.replica import Replica, Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import publish_table

# 2^14 registers: a sketch takes 16 KB at most, and its standard error is 0.8%.
SKETCH_BITS = 14

# Maps each sketch column to its source column in the journal.
_SKETCH_COLUMNS = {"supports": "support", "skus": "sku"}

SUMMARY_LAYOUT = Layout(
    (
        *columns("string", *SITE_KEY),
        Field("day", "date"),
        *columns("binary", *_SKETCH_COLUMNS),
    )
)


def build_daily_sketches(movements: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of supports and SKUs per site and day."""
    # Hash the values first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(
            value_if(xxhash64(column), col(column).isNotNull()), SKETCH_BITS
        ).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    ]
    return MOVEMENT_TIME.dated(movements).groupBy(*SITE_KEY, "day").agg(*sketches)


def estimate_counts_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per site at the daily, weekly and all-time levels."""
    period_starts = {
        "DAY": col("day"),
        "WEEK": week_start(col("day")),
        "ALL": lit(None).cast("date"),
    }
    periods = create_map(
        *(lit(part) for entry in period_starts.items() for part in entry)
    )
    return (
        daily_sketches.select("*", explode(periods).alias("level", "period_start"))
        .groupBy("level", *SITE_KEY, "period_start")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            )
        )
    )


def approx_distinct_handling(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Estimate distinct supports and SKUs per day, week and overall, publishing the daily sketches to ``target``."""
    daily_sketches = build_daily_sketches(Replica.of(spark, source)["stock_movements"])
    return estimate_counts_per_period(
        publish_table(daily_sketches, SUMMARY_LAYOUT, target, "handling-summaries")
    )

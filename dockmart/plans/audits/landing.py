"""Audits of late-arriving data and its effect on incremental loads that use a high-water mark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    when,
)

from dockmart.defaults import FIRST_HOURLY_RUN, LAST_HOURLY_RUN, SAFETY_HOURS
from dockmart.functions.measures import null_as_zero
from dockmart.functions.times import (
    MIN_TIMESTAMP,
    hour_start,
    latest_change,
    add_hours,
    seconds_between,
    timestamp_ntz_literal,
    whole_hours_between,
)
from dockmart.operators.calendars import (
    calendar_window,
    preceding_periods_window,
    hour_spine,
)
from dockmart.operators.joins import lookup_join
from dockmart.operators.reshape import union_by_name, union_with_labels
from dockmart.operators.running import interval_boundary_counts
from dockmart.plans.entities import deduplicate_movements
from dockmart.sources.replica import Replica, Source
from dockmart.storage.workspace import materialize

LAG_SOURCES = [
    "stock_movements",
    "stock_units",
    "prep_lines",
    "order_lines",
    "shipments",
]
LAG_PERCENTILES = [50, 90, 95, 99]


def approx_landing_lag(
    spark: SparkSession, source: Source, *, accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles of the lag from change to landing for each table, to size the lookback window.

    The relative rank error is at most 1 / ``accuracy``. Only small quantile sketches are shuffled.
    """
    replica = Replica.of(spark, source)
    lag = (
        seconds_between(col("change_ts"), col("landed_ts")).cast("double").alias("lag")
    )
    lag_dfs = {
        table: replica[table].filter(col("change_ts").isNotNull()).select(lag)
        for table in LAG_SOURCES
    }
    percentiles = percentile_approx(
        "lag", [percent / 100 for percent in LAG_PERCENTILES], accuracy
    )
    return (
        union_with_labels(lag_dfs, "source")
        .groupBy("source")
        .agg(
            count("*").alias("row_count"),
            map_from_arrays(lit(LAG_PERCENTILES), percentiles).alias("lags"),
        )
        .select("source", "row_count", explode("lags").alias("percent", "lag_seconds"))
        .select("source", "percent", "row_count", "lag_seconds")
    )


def late_rows_missed(
    spark: SparkSession, source: Source, *, safety_hours: int = SAFETY_HOURS
) -> DataFrame:
    """Return the stock movements an hourly load never picks up, with the lookback each would have needed.

    Watermarks never decrease, so a row missed by the first run after it lands is missed by all later runs. The
    hourly watermarks are materialized first so Spark knows their size and can join without shuffling the movements.
    """
    movements = Replica.of(spark, source)["stock_movements"].withColumn(
        "hour", hour_start(col("landed_ts"))
    )
    hourly_max = movements.groupBy("hour").agg(F.max("change_ts").alias("newest"))
    watermarks = hourly_max.select(
        "hour",
        _watermark(F.max("newest").over(preceding_periods_window("hour"))).alias(
            "mark"
        ),
    )

    change_ts = col("change_ts")
    watermark = col("mark")
    missed = lookup_join(
        movements, materialize(watermarks, "hourly-marks"), ["hour"], "inner"
    ).filter(change_ts.isNull() | (change_ts < add_hours(watermark, -safety_hours)))
    return deduplicate_movements(missed, "change_ts", "landed_ts", "mark").withColumns(
        {
            "cause": when(change_ts.isNull(), "NO_CHANGE_TIME").otherwise("LATE"),
            "hours_needed": ceil(seconds_between(change_ts, watermark) / 3600).cast(
                "bigint"
            ),
        }
    )


def watermark_run_history(
    spark: SparkSession,
    source: Source,
    *,
    first_run: datetime = FIRST_HOURLY_RUN,
    last_run: datetime = LAST_HOURLY_RUN,
    safety_hours: int = SAFETY_HOURS,
) -> DataFrame:
    """Return the watermark, batch size and rows re-read due to the lookback for each hourly stock movement load.

    The runs are not replayed. A row is read by every run from the first after it lands to the last whose
    lookback still covers it, so it adds one start and one end to a running count, however many runs it spans.
    """
    first_run_ts = timestamp_ntz_literal(first_run)
    landed_ts = col("landed_ts")
    run_offset = when(landed_ts < first_run_ts, 0).otherwise(
        whole_hours_between(first_run_ts, landed_ts) + 1
    )
    movements = (
        Replica.of(spark, source)["stock_movements"]
        .filter(
            col("change_ts").isNotNull() & (landed_ts < timestamp_ntz_literal(last_run))
        )
        .withColumn("run_at", add_hours(first_run_ts, run_offset))
        .withColumn("hour", hour_start(col("change_ts")))
    )
    hourly_max = materialize(
        movements.groupBy("run_at", "hour").agg(F.max("change_ts").alias("newest")),
        "change-hours",
    )
    max_per_run = hourly_max.groupBy("run_at").agg(F.max("newest").alias("newest"))
    runs = (
        hour_spine(spark, first_run, last_run, "run_at")
        .join(max_per_run, "run_at", "left")
        .select(
            "run_at",
            _watermark(F.max("newest").over(preceding_periods_window("run_at"))).alias(
                "mark_before"
            ),
            _watermark(F.max("newest").over(calendar_window("run_at"))).alias(
                "mark_after"
            ),
        )
    )

    thresholds = runs.select(
        add_hours(col("mark_before"), -safety_hours).alias("threshold")
    )
    num_thresholds_met = col("earlier") + size(
        F.filter("within", lambda threshold: threshold <= col("change_ts"))
    )
    joined = lookup_join(
        movements, _thresholds_per_hour(hourly_max, thresholds), ["hour"], "inner"
    )
    intervals = deduplicate_movements(
        joined,
        "run_at",
        add_hours(first_run_ts, num_thresholds_met).alias("dropped_at"),
    )
    boundary_counts = interval_boundary_counts(
        intervals, "run_at", "dropped_at"
    ).withColumnRenamed("at", "run_at")

    rows_read = F.sum(null_as_zero("starts") - null_as_zero("ends")).over(
        calendar_window("run_at")
    )
    return runs.join(boundary_counts, "run_at", "left").select(
        *runs.columns,
        rows_read.alias("taken"),
        null_as_zero("starts").alias("first_taken"),
        (rows_read - null_as_zero("starts")).alias("reread"),
    )


def _thresholds_per_hour(hours: DataFrame, thresholds: DataFrame) -> DataFrame:
    """For each of ``hours``, count the ``earlier`` thresholds and collect those ``within`` that hour.

    This way a row is compared only with the thresholds in its own hourly bucket. There is one threshold per run.
    """
    return (
        union_by_name(
            [
                thresholds.withColumn("hour", hour_start(col("threshold"))),
                hours.select("hour"),
            ]
        )
        .groupBy("hour")
        .agg(collect_list("threshold").alias("within"))
        .withColumn(
            "earlier",
            null_as_zero(F.sum(size("within")).over(preceding_periods_window("hour"))),
        )
    )


def _watermark(max_change_ts: Column) -> Column:
    return latest_change(max_change_ts, floor=MIN_TIMESTAMP)

"""Date and hour spines and gap filling, so reports include periods with no activity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from dockmart.functions.measures import null_as_zero, sum_if
from dockmart.functions.periods import DayRange
from dockmart.functions.times import (
    add_hours,
    timestamp_ntz_literal,
    whole_hours_between,
)
from dockmart.operators.reshape import union_by_name
from dockmart.session import get_shuffle_partitions

# Long gaps between active hours are filled in chunks of this many hours.
_CHUNK_HOURS = 1024


def date_spine(spark: SparkSession, days: DayRange) -> DataFrame:
    """Return one row per day, in a ``day`` column."""
    offsets = spark.range(0, len(days), numPartitions=1)
    return offsets.select(date_add(lit(days.first), col("id").cast("int")).alias("day"))


def hour_spine(
    spark: SparkSession, start: datetime, end: datetime, hour_col: str
) -> DataFrame:
    """Return one row per hour from ``start`` to ``end``, inclusive."""
    offsets = spark.range(0, (end - start) // timedelta(hours=1) + 1, numPartitions=1)
    return offsets.select(
        add_hours(timestamp_ntz_literal(start), col("id")).alias(hour_col)
    )


def zero_filled_daily_totals(
    spark: SparkSession, days: DayRange, measure_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Sum every measure in ``measure_dfs`` by ``day``, returning 0 for days with no data."""
    unioned = union_by_name([date_spine(spark, days), *measure_dfs]).filter(
        days.holds("day")
    )
    return unioned.groupBy("day").agg(
        *(sum_if(name).alias(name) for name in unioned.columns if name != "day")
    )


def fill_missing_hours(
    df: DataFrame, hour_col: str, fill_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add a row for each missing hour between the rows of ``df``, which has one row per active hour.

    Columns in added rows default to 0, or to their ``fill_exprs`` entry evaluated on the preceding active row.
    One bad date can create a gap of centuries, so gaps are chunked and repartitioned before being exploded.
    """
    next_active_hour = lead(hour_col).over(calendar_window(hour_col))
    gaps = df.withColumn(
        "_idle", null_as_zero(whole_hours_between(col(hour_col), next_active_hour) - 1)
    )
    chunks = gaps.withColumn(
        "_first", explode(sequence(lit(0), "_idle", lit(_CHUNK_HOURS)))
    )
    hour_offsets = sequence("_first", least("_idle", col("_first") + _CHUNK_HOURS - 1))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), hour_col, "_first"
    )
    is_active = col("_step") == 0
    value_cols = [name for name in df.columns if name != hour_col]
    return repartitioned.withColumn("_step", explode(hour_offsets)).select(
        add_hours(col(hour_col), col("_step")).alias(hour_col),
        *(
            when(is_active, col(name))
            .otherwise((fill_exprs or {}).get(name, 0))
            .alias(name)
            for name in value_cols
        ),
    )


def calendar_window(period_col: str) -> WindowSpec:
    """Return a time-ordered window for data already aggregated to one row per day or hour.

    The window is unpartitioned and runs in a single task. That is only safe at this grain: a year has at
    most 8,784 hours, regardless of the underlying data volume.
    """
    return Window.orderBy(period_col)


def preceding_periods_window(period_col: str) -> WindowSpec:
    """Return a :func:`calendar_window` whose frame covers all rows before the current one."""
    return calendar_window(period_col).rowsBetween(Window.unboundedPreceding, -1)

"""Yard reports: truck dwell times and hourly occupancy."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, greatest

from dockmart.defaults import OWN_YARD
from dockmart.domain import Yard
from dockmart.functions.choices import all_of, all_not_null
from dockmart.functions.measures import value_if, null_as_zero, sum_if
from dockmart.functions.times import hour_start, minutes_between
from dockmart.operators.calendars import preceding_periods_window, fill_missing_hours
from dockmart.operators.running import running_totals, interval_boundary_counts
from dockmart.plans.yard.timeline import (
    MILESTONE_COLUMNS,
    filter_appointment_events,
    gate_time_aggregates,
    yard_timeline,
)
from dockmart.sources.replica import Replica, Source


def yard_dwell_daily(
    spark: SparkSession, source: Source, *, yard: Yard = OWN_YARD
) -> DataFrame:
    """Compute the mean wait, bay and total dwell time per arrival date and dock.

    Visits with missing or out-of-order milestones would distort the means, so they are excluded from them
    and counted separately.
    """
    visits = yard_timeline(spark, source, yard=yard).filter(col("gate_in").isNotNull())
    is_complete = all_not_null(MILESTONE_COLUMNS)
    is_ordered = all_of(
        col(earlier) <= col(later) for earlier, later in pairwise(MILESTONE_COLUMNS)
    )

    def mean_minutes(start_col: str, end_col: str) -> Column:
        return avg(
            value_if(
                minutes_between(col(start_col), col(end_col)), is_complete & is_ordered
            )
        )

    return visits.groupBy(col("gate_in").cast("date").alias("day"), "dock").agg(
        count("*").alias("visits"),
        count_if(~is_complete).alias("incomplete"),
        count_if(is_complete & ~is_ordered).alias("disordered"),
        mean_minutes("gate_in", "bay_in").alias("mean_wait_minutes"),
        mean_minutes("bay_in", "bay_out").alias("mean_bay_minutes"),
        mean_minutes("gate_in", "gate_out").alias("mean_stay_minutes"),
    )


def yard_hourly_occupancy(
    spark: SparkSession, source: Source, *, yard: Yard = OWN_YARD
) -> DataFrame:
    """Compute hourly arrivals, departures, and opening and peak occupancy for sizing gates and parking.

    Each visit becomes two events instead of being exploded into one row per hour. Occupancy at any instant
    is the balance carried over from earlier hours plus the running net change within the current hour.
    """
    events = filter_appointment_events(Replica.of(spark, source)["yard_history"], yard)
    visits = events.groupBy("appointment").agg(*gate_time_aggregates())
    gate_counts = interval_boundary_counts(visits, "gate_in", "gate_out").withColumn(
        "hour_start", hour_start(col("at"))
    )

    net_change = col("starts") - col("ends")
    hourly_totals = (
        running_totals(gate_counts, ["hour_start"], [asc("at")], {"net": net_change})
        .groupBy("hour_start")
        .agg(
            sum_if("starts").alias("starts"),
            sum_if("ends").alias("ends"),
            sum_if(net_change, col("at") == col("hour_start")).alias("net_on_the_hour"),
            F.max("running_net").alias("highest_net"),
        )
    )

    carryover = null_as_zero(
        F.sum(net_change).over(preceding_periods_window("hour_start"))
    )
    occupancy = hourly_totals.select(
        "hour_start",
        col("starts").alias("arrivals"),
        col("ends").alias("departures"),
        (carryover + col("net_on_the_hour")).alias("trucks_at_start"),
        (carryover + greatest("net_on_the_hour", "highest_net")).alias("peak_trucks"),
        (carryover + net_change).alias("trucks_at_end"),
    )
    forward_fill_values = dict.fromkeys(
        ["trucks_at_start", "peak_trucks"], col("trucks_at_end")
    )
    return fill_missing_hours(occupancy, "hour_start", forward_fill_values).drop(
        "trucks_at_end"
    )

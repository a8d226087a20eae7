"""Lead times between prep milestones, and on-time pickup performance of carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, datediff, floor

from dockmart.defaults import OWN_YARD
from dockmart.domain import SITE_KEY, Yard
from dockmart.functions.measures import value_if, sum_if
from dockmart.functions.times import placeholder_as_null, seconds_between, week_start
from dockmart.operators.running import nearest_rank_percentile, running_totals
from dockmart.plans.outbound.shipments import (
    first_valid_timestamp,
    milestones,
    coalesce_mother_child,
    with_shipments,
)
from dockmart.plans.outbound.transport import with_transport
from dockmart.sources.replica import Replica, Source

# Start and end milestone columns of each lead time interval (leg).
LEAD_TIME_INTERVALS = {
    "PACKING": ("integrated_at", "packed_at"),
    "SHIPPING": ("packed_at", "shipped_at"),
    "INVOICING": ("packed_at", "invoiced_at"),
    "OVERALL": ("integrated_at", "shipped_at"),
}


def order_cycle_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the median, 90th percentile and maximum duration of each leg per site, order intake week and channel.

    A prep is included in a leg only if it has both milestones, in order. Percentiles are exact to the minute.
    """
    replica = Replica.of(spark, source)
    preps = with_shipments(replica["prep_headers"], replica["shipments"])
    durations = preps.withColumns(
        {
            "integrated_at": placeholder_as_null(coalesce_mother_child("created_ts")),
            **milestones(),
        }
    ).select(
        *SITE_KEY,
        week_start(col("integrated_at")).alias("week"),
        coalesce_mother_child("channel").alias("channel"),
        *(
            seconds_between(col(start), col(end)).alias(leg)
            for leg, (start, end) in LEAD_TIME_INTERVALS.items()
        ),
    )
    group_cols = [*SITE_KEY, "week", "channel", "leg"]
    histogram = (
        durations.unpivot(
            [*SITE_KEY, "week", "channel"], list(LEAD_TIME_INTERVALS), "leg", "seconds"
        )
        .filter(col("week").isNotNull() & (col("seconds") >= 0))
        .groupBy(
            *group_cols, floor(col("seconds").cast("bigint") / 60).alias("minutes")
        )
        .agg(count("*").alias("preps"))
    )
    return (
        running_totals(histogram, group_cols, [asc("minutes")], {"preps": col("preps")})
        .groupBy(*group_cols)
        .agg(
            sum_if("preps").alias("preps"),
            nearest_rank_percentile("minutes", "preps", 50).alias("median_minutes"),
            nearest_rank_percentile("minutes", "preps", 90).alias("p90_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def carrier_punctuality(
    spark: SparkSession, source: Source, *, yard: Yard = OWN_YARD
) -> DataFrame:
    """Count on-time, late and uncollected preps per site, planned pickup week and carrier.

    A prep is on time if its truck left ``yard`` by the planned date. Preps without a carrier form their own group.
    """
    replica = Replica.of(spark, source)
    preps = with_shipments(
        with_transport(replica["prep_headers"], replica, yard), replica["shipments"]
    )
    planned_date = first_valid_timestamp("pickup_ts").cast("date")
    days_late = col("days_late")
    return (
        preps.filter(planned_date.isNotNull())
        .withColumn("days_late", datediff(col("gate_out").cast("date"), planned_date))
        .groupBy(
            *SITE_KEY, week_start(planned_date).alias("week"), "carrier", "carrier_name"
        )
        .agg(
            count("*").alias("preps"),
            count_if(days_late <= 0).alias("on_time"),
            count_if(days_late > 0).alias("late"),
            count_if(days_late.isNull()).alias("not_collected"),
            avg(value_if(days_late, days_late > 0)).alias("mean_days_late"),
        )
    )

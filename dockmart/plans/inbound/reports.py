"""Inbound reports: delivery discrepancies, appointment punctuality and dock-to-stock times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, lit

from dockmart.defaults import MAIN_SITE, OWN_YARD
from dockmart.domain import RECEIPT_KEY, SITE_KEY, Site, Yard
from dockmart.functions.measures import value_if, sum_if
from dockmart.functions.split_time import SplitTime
from dockmart.functions.times import minutes_between, seconds_between, week_start
from dockmart.operators.joins import lookup_join
from dockmart.operators.reshape import union_by_name
from dockmart.operators.running import nearest_rank_percentile, running_totals
from dockmart.plans.entities import with_item_columns
from dockmart.plans.inbound.received import (
    DELIVERY_KEY,
    POSITION_KEY,
    inbound_received,
    get_received_goods,
    get_validated_receipts,
)
from dockmart.plans.yard.timeline import yard_timeline
from dockmart.sources.replica import Replica, Source


def inbound_discrepancies(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Report short, surplus and unannounced quantities per delivery, for claims against suppliers.

    Quantities are compared per position, so a surplus on one support cannot offset a shortage on another.
    """
    replica = Replica.of(spark, source)
    expected = site.rows(replica["expected_inbound"]).select(
        *POSITION_KEY, "qty", lit(1).alias("announcement")
    )
    deliveries = get_validated_receipts(replica, site).select(
        *RECEIPT_KEY, *DELIVERY_KEY
    )
    received = lookup_join(
        get_received_goods(replica, site), deliveries, RECEIPT_KEY, "inner"
    )
    positions = (
        union_by_name(
            [expected, received.select(*POSITION_KEY, col("qty").alias("received_qty"))]
        )
        .groupBy(*POSITION_KEY)
        .agg(
            sum_if("qty").alias("forecast"),
            sum_if("received_qty").alias("actual"),
            count("announcement").alias("announcements"),
        )
    )
    surplus = col("actual") - col("forecast")
    return positions.groupBy(*DELIVERY_KEY).agg(
        count("*").alias("positions"),
        count_if(surplus == 0).alias("matched_positions"),
        sum_if("forecast").alias("forecast_qty"),
        sum_if("actual").alias("actual_qty"),
        sum_if(-surplus, surplus < 0).alias("short_qty"),
        sum_if(surplus, surplus > 0).alias("over_qty"),
        sum_if("actual", col("announcements") == 0).alias("unannounced_qty"),
    )


def appointment_punctuality(
    spark: SparkSession,
    source: Source,
    *,
    grace_minutes: int = 30,
    yard: Yard = OWN_YARD,
) -> DataFrame:
    """Count early, on-time, late and no-show inbound trucks at ``yard``, per site and appointment date.

    A truck with several receipts for one site is due at the earliest of their planned times.
    """
    replica = Replica.of(spark, source)
    bookings = (
        replica["receipts"]
        .select(*SITE_KEY, "appointment", SplitTime("planned_").time().alias("slot"))
        .dropna()
    )
    slots = bookings.groupBy(*SITE_KEY, "appointment").agg(F.min("slot").alias("slot"))
    delay = minutes_between(col("slot"), col("gate_in"))
    return (
        slots.join(yard_timeline(spark, replica, yard=yard), "appointment", "left")
        .groupBy(*SITE_KEY, col("slot").cast("date").alias("day"))
        .agg(
            count("*").alias("appointments"),
            count_if(delay < -grace_minutes).alias("early"),
            count_if(F.abs(delay) <= grace_minutes).alias("on_time"),
            count_if(delay > grace_minutes).alias("late"),
            count_if(delay.isNull()).alias("not_seen"),
            avg(value_if(delay, delay > grace_minutes)).alias("mean_delay_minutes"),
        )
    )


def dock_to_stock_times(
    spark: SparkSession,
    source: Source,
    *,
    site: Site = MAIN_SITE,
    yard: Yard = OWN_YARD,
) -> DataFrame:
    """Compute the mean, median, p90 and maximum time from truck arrival to put-away, per week and category.

    The percentiles are exact. They are computed from a histogram of whole seconds rather than by sorting positions.
    """
    replica = Replica.of(spark, source)
    arrived_at = col("gate_in")
    put_away_at = col("put_away_at")
    positions = (
        inbound_received(spark, replica, site=site, yard=yard)
        .groupBy(*POSITION_KEY)
        .agg(
            sum_if("received_qty").alias("pieces"),
            F.max(arrived_at).alias("gate_in"),
            F.max(put_away_at).alias("put_away_at"),
        )
        .filter(put_away_at >= arrived_at)
        .withColumn("activity", lit(site.activity))
    )
    duration_seconds = seconds_between(arrived_at, put_away_at).cast("bigint")
    histogram = (
        with_item_columns(positions, replica["item_master"], "category")
        .groupBy(
            week_start(arrived_at).alias("week"),
            "category",
            duration_seconds.alias("seconds"),
        )
        .agg(count("*").alias("positions"), sum_if("pieces").alias("pieces"))
    )
    group_key = ["week", "category"]
    total_seconds = F.sum(col("seconds").cast("double") * col("positions"))
    return (
        running_totals(
            histogram, group_key, [asc("seconds")], {"positions": col("positions")}
        )
        .groupBy(*group_key)
        .agg(
            sum_if("positions").alias("positions"),
            sum_if("pieces").alias("pieces"),
            (total_seconds / F.sum("positions")).alias("mean_seconds"),
            nearest_rank_percentile("seconds", "positions", 50).alias("median_seconds"),
            nearest_rank_percentile("seconds", "positions", 90).alias("p90_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )

"""Outbound reports: volume, backlog, punctuality and order fulfilment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    greatest,
    lit,
    when,
)

from dockmart.defaults import MAIN_SITE, ORDER_DATE_RANGE
from dockmart.domain import PREP_KEY, SHIPPED, SITE_KEY, Site
from dockmart.functions.choices import classify, all_not_null, null_as_false
from dockmart.functions.measures import value_if, sum_if
from dockmart.functions.periods import DayRange
from dockmart.functions.times import placeholder_as_null, minutes_between
from dockmart.operators.calendars import calendar_window, zero_filled_daily_totals
from dockmart.plans.entities import get_latest_child_shipments, is_cancelled
from dockmart.plans.outbound.instructions import flow_description
from dockmart.plans.outbound.shipments import (
    first_valid_timestamp,
    coalesce_mother_child,
    with_shipments,
)
from dockmart.plans.outbound.transport import LOAD_DATE
from dockmart.sources.replica import Replica, Source

# A prep that has been open for more than this many days counts as aged.
AGED_AFTER_DAYS = 3


def outbound_flow_volumes(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Count preps, cancelled preps and picked pieces per load date and outbound flow."""
    headers = site.rows(Replica.of(spark, source)["prep_headers"])
    return headers.groupBy(LOAD_DATE.day().alias("load_date"), "flow").agg(
        flow_description().alias("flow_description"),
        count("*").alias("preps"),
        count_if(is_cancelled()).alias("cancelled_preps"),
        sum_if("done_qty").alias("picked_pieces"),
    )


def order_fulfilment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer order's status and the ordered, picked and shipped quantities of its uncancelled preps.

    Units are aggregated per line and lines per prep before each join to avoid fan-out.
    """
    replica = Replica.of(spark, source)
    quantity_cols = ["ordered_qty", "picked_qty", "shipped_qty"]
    shipped_units = replica["stock_units"].filter(col("stock_type") == SHIPPED)
    shipped_per_line = shipped_units.groupBy("line_no").agg(
        sum_if("qty").alias("shipped_qty")
    )
    lines = replica["prep_lines"].join(shipped_per_line, "line_no", "left")
    prep_totals = lines.groupBy(*PREP_KEY).agg(
        *(sum_if(name).alias(name) for name in quantity_cols)
    )

    order_key = [*SITE_KEY, "order_year", "order_no"]
    cancelled = null_as_false(is_cancelled())
    orders = (
        replica["prep_headers"]
        .filter(all_not_null(order_key))
        .join(prep_totals, PREP_KEY, "left")
        .groupBy(*order_key)
        .agg(
            count("*").alias("preps"),
            count_if(cancelled).alias("cancelled_preps"),
            *(sum_if(name, ~cancelled).alias(name) for name in quantity_cols),
        )
    )
    ordered_qty = col("ordered_qty")
    shipped_qty = col("shipped_qty")
    status_rules = {
        "CANCELLED": col("cancelled_preps") == col("preps"),
        "OPEN": shipped_qty <= 0,
        "PARTIAL": shipped_qty < ordered_qty,
    }
    return orders.withColumns(
        {
            "fill_rate": when(ordered_qty > 0, shipped_qty / ordered_qty),
            "status": classify(status_rules, "COMPLETE"),
        }
    )


def packing_punctuality(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Count on-time, late and not yet packed preps per due date and channel, with the mean delay of late preps."""
    replica = Replica.of(spark, source)
    preps = with_shipments(
        _get_uncancelled_headers(replica, site), replica["shipments"]
    ).select(
        first_valid_timestamp("latest_pack_ts").alias("deadline"),
        coalesce_mother_child("channel").alias("channel"),
        _packed_at("child_").alias("packed_at"),
    )
    deadline = col("deadline")
    packed_at = col("packed_at")
    return (
        preps.filter(deadline.isNotNull())
        .groupBy(deadline.cast("date").alias("due_date"), "channel")
        .agg(
            count("*").alias("preps"),
            count_if(packed_at <= deadline).alias("on_time"),
            count_if(packed_at > deadline).alias("late"),
            count_if(packed_at.isNull()).alias("unpacked"),
            avg(
                value_if(minutes_between(deadline, packed_at), packed_at > deadline)
            ).alias("mean_delay_minutes"),
        )
    )


def daily_prep_backlog(
    spark: SparkSession,
    source: Source,
    *,
    days: DayRange = ORDER_DATE_RANGE,
    site: Site = MAIN_SITE,
) -> DataFrame:
    """Count the preps opened and packed each day, and the open and aged backlog at the end of the day.

    Preps are not exploded into one row per open day. Each cohort has one event for entering the backlog and
    one for leaving it, and the backlog is the running balance of those events.
    """
    aged_date = date_add("opens", AGED_AFTER_DAYS + 1)
    becomes_aged = ~null_as_false(col("closes") <= aged_date)
    events = (
        _build_backlog_cohorts(Replica.of(spark, source), site)
        .withColumns(
            {
                "ages": when(becomes_aged, aged_date),
                "closes_aged": when(becomes_aged, col("closes")),
            }
        )
        .unpivot(
            ["preps", "pieces"],
            ["opens", "closes", "ages", "closes_aged"],
            "step",
            "step_day",
        )
        .filter(col("step_day").isNotNull())
    )

    def sum_events(event_type: str, measure: str = "preps") -> Column:
        return sum_if(measure, col("step") == event_type)

    # Events before the date range are clamped to its first day to form the opening balance.
    daily_changes = (
        events.withColumn("preps_that_day", value_if("preps", days.holds("step_day")))
        .groupBy(greatest("step_day", lit(days.first)).alias("day"))
        .agg(
            sum_events("opens", "preps_that_day").alias("opened"),
            sum_events("closes", "preps_that_day").alias("closed"),
            (sum_events("opens") - sum_events("closes")).alias("open_preps"),
            (sum_events("opens", "pieces") - sum_events("closes", "pieces")).alias(
                "open_pieces"
            ),
            (sum_events("ages") - sum_events("closes_aged")).alias("aged_preps"),
        )
    )
    balances = {
        name: F.sum(name).over(calendar_window("day"))
        for name in ("open_preps", "open_pieces", "aged_preps")
    }
    return zero_filled_daily_totals(spark, days, [daily_changes]).withColumns(balances)


def _build_backlog_cohorts(replica: Replica, site: Site) -> DataFrame:
    """Count preps and pieces by open date and close date. The close date is null until a prep is packed."""
    open_date = placeholder_as_null(col("created_ts")).cast("date")
    packed_date = _packed_at().cast("date")
    close_date = when(packed_date.isNotNull(), greatest(open_date, packed_date))
    intervals = get_latest_child_shipments(site.rows(replica["shipments"])).select(
        *PREP_KEY, open_date.alias("opens"), close_date.alias("closes")
    )
    return (
        _get_uncancelled_headers(replica, site)
        .join(intervals.filter(col("opens").isNotNull()), PREP_KEY)
        .groupBy("opens", "closes")
        .agg(count("*").alias("preps"), sum_if("total_qty").alias("pieces"))
    )


def _get_uncancelled_headers(replica: Replica, site: Site) -> DataFrame:
    return site.rows(replica["prep_headers"]).filter(~null_as_false(is_cancelled()))


def _packed_at(prefix: str = "") -> Column:
    return when(
        col(f"{prefix}packed_flag") == 1, placeholder_as_null(col(f"{prefix}packed_ts"))
    )

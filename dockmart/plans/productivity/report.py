"""The productivity report: metrics for all activities, one row per calendar day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockmart.defaults import MAIN_SITE, REPORT_DAY
from dockmart.domain import Site
from dockmart.functions.measures import value_if
from dockmart.functions.periods import DayRange
from dockmart.operators.calendars import zero_filled_daily_totals
from dockmart.plans.productivity.activities import (
    HANGING,
    daily_packing,
    daily_picking,
    daily_put_away,
    daily_receiving,
    daily_shipping,
)
from dockmart.sources.replica import Replica, Source


def productivity_report(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = None,
    first_day: date | None = None,
    site: Site = MAIN_SITE,
) -> DataFrame:
    """Return daily metrics from ``first_day`` to the day before ``run_date``, including days with no activity.

    By default ``run_date`` is today and only yesterday is covered. A day's row does not depend on the range.
    """
    last_day = (run_date or date.today()) - timedelta(days=1)
    days = DayRange(first_day or last_day, last_day)
    replica = Replica.of(spark, source)
    packing_metrics = daily_packing(spark, replica, days=days, site=site).select(
        "day",
        value_if("net_qty", col("family") == HANGING).alias("packing_goh"),
        value_if("net_qty", col("family") != HANGING).alias("packing_flat"),
    )
    daily_metrics = [
        daily_receiving(spark, replica, days=days),
        daily_put_away(spark, replica, days=days, site=site),
        daily_picking(spark, replica, days=days, site=site),
        packing_metrics,
        daily_shipping(spark, replica, days=days),
    ]
    return zero_filled_daily_totals(spark, days, daily_metrics).select(
        "day",
        "unloading_goh",
        "put_away_goh",
        "flat_cartons",
        (col("cartons_a") + col("whole_supports")).alias("put_away_and_picking"),
        "samples_units",
        # No source records outbound samples. The column is left blank for report users to fill in.
        lit("").alias("samples_outbound"),
        "picking_goh",
        "pick_manual",
        "pick_sorter",
        (col("sorter_packed") + col("pack_400_s")).alias("sorter"),
        (col("mezzanine_boxes") + col("cartons_c")).alias("mezzanine"),
        (col("packing_flat") + col("pack_400_v")).alias("packing_manual"),
        "packing_goh",
        "shipped_parcels",
        "pack_400_s",
        "pack_400_v",
    )


def daily_productivity_report(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = REPORT_DAY,
    site: Site = MAIN_SITE,
) -> DataFrame:
    """Return the year-to-date productivity report, from 1 January to the day before ``run_date``."""
    year_start = (run_date - timedelta(days=1)).replace(month=1, day=1)
    return productivity_report(
        spark, source, run_date=run_date, first_day=year_start, site=site
    )

"""Stock reports: ageing, ABC classification by pick frequency, and days of cover."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    datediff,
    desc,
    greatest,
    lit,
    try_divide,
    when,
)

from dockmart.defaults import DEMAND_DAYS, REPORT_DAY
from dockmart.domain import SITE_KEY
from dockmart.functions.choices import classify
from dockmart.functions.measures import null_as_zero, sum_if
from dockmart.functions.periods import DayRange
from dockmart.functions.split_time import SplitTime
from dockmart.operators.reshape import union_by_name
from dockmart.operators.running import running_totals
from dockmart.plans.entities import PICK_TIME, with_item_columns
from dockmart.plans.stock.places import is_unreserved, filter_on_hand
from dockmart.sources.replica import Replica, Source

# Minimum age in days for each age band, oldest first.
AGE_BANDS = {"181+": 181, "91-180": 91, "31-90": 31, "0-30": 0}

# Upper threshold of each pick class, as a cumulative percentage of a site's picks. The rest is class C.
PICK_CLASSES = {"A": 80, "B": 95}


def stock_ageing(
    spark: SparkSession, source: Source, *, run_date: date = REPORT_DAY
) -> DataFrame:
    """Report unreserved stock by age band as of ``run_date``, in pieces and litres per site, owner and category.

    Units are pre-aggregated per SKU before the item master join to reduce skew from hot SKUs.
    """
    replica = Replica.of(spark, source)
    age_days = datediff(lit(run_date), SplitTime("created_").day())
    age_band = classify(
        {name: col("age") >= min_age for name, min_age in AGE_BANDS.items()},
        otherwise="UNKNOWN",
    )
    sku_totals = (
        filter_on_hand(replica["stock_units"])
        .filter(is_unreserved())
        .withColumn("age", when(age_days >= 0, age_days))
        .groupBy(*SITE_KEY, "sku", "owner", age_band.alias("age_band"))
        .agg(
            count("*").alias("units"),
            sum_if("qty").alias("pieces"),
            F.max("age").alias("age"),
        )
    )
    litres = col("pieces").cast("decimal(19,0)") * col("volume")
    return (
        with_item_columns(sku_totals, replica["item_master"], "category", "volume")
        .groupBy(*SITE_KEY, "owner", "category", "age_band")
        .agg(
            sum_if("units").alias("units"),
            sum_if("pieces").alias("pieces"),
            sum_if(litres).cast("decimal(38,3)").alias("litres"),
            F.max("age").alias("oldest_days"),
        )
    )


def stock_days_of_cover(
    spark: SparkSession, source: Source, *, days: DayRange = DEMAND_DAYS
) -> DataFrame:
    """Compute days of cover for each SKU's unreserved stock, based on its pick rate during ``days``.

    Cover is 0 for an out-of-stock SKU and null for a SKU with no picks in the period.
    """
    replica = Replica.of(spark, source)
    item_key = [*SITE_KEY, "sku"]
    unreserved_stock = filter_on_hand(replica["stock_units"]).filter(is_unreserved())
    picks = PICK_TIME.dated(replica["prep_lines"].filter(col("picked_qty") > 0), days)
    totals = (
        union_by_name(
            [
                unreserved_stock.select(*item_key, "qty"),
                picks.select(*item_key, "picked_qty"),
            ]
        )
        .filter(col("sku").isNotNull())
        .groupBy(*item_key)
        .agg(
            sum_if("qty").alias("free_pieces"),
            sum_if("picked_qty").alias("picked_pieces"),
        )
    )
    days_of_cover = try_divide(
        greatest("free_pieces", lit(0)) * len(days), "picked_pieces"
    )
    return totals.withColumn("days_of_cover", days_of_cover)


def sku_pick_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each site's SKUs by pick frequency, assign ABC classes and add their unreserved stock.

    The class is based on the cumulative picks of higher-ranked SKUs, so a SKU that crosses a threshold
    stays in the higher class.
    """
    replica = Replica.of(spark, source)
    item_key = [*SITE_KEY, "sku"]
    pick_totals = (
        replica["prep_lines"]
        .filter(col("sku").isNotNull() & (col("picked_qty") > 0))
        .groupBy(*item_key)
        .agg(count("*").alias("picks"), sum_if("picked_qty").alias("pieces"))
    )
    ranked = running_totals(
        pick_totals,
        SITE_KEY,
        [desc("picks"), asc("sku")],
        {"skus": lit(1), "picks": col("picks")},
    )
    unreserved_stock = (
        filter_on_hand(replica["stock_units"])
        .filter(is_unreserved())
        .groupBy(*item_key)
        .agg(sum_if("qty").alias("free_pieces"))
    )

    preceding_picks = col("running_picks") - col("picks")
    total_picks = col("overall_picks")
    class_rules = {
        name: preceding_picks * 100 < total_picks * percent
        for name, percent in PICK_CLASSES.items()
    }
    return ranked.join(unreserved_stock, item_key, "left").select(
        *item_key,
        "picks",
        "pieces",
        col("running_skus").alias("pick_rank"),
        classify(class_rules, otherwise="C").alias("pick_class"),
        (col("running_picks") / total_picks).alias("cumulative_share"),
        null_as_zero("free_pieces").alias("free_pieces"),
    )

"""Billing reports: the monthly statement and services that were ordered but not billed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, grouping, trunc

from dockmart.domain import PREP_KEY, PREP_NUMBER, SITE_KEY
from dockmart.functions.choices import classify
from dockmart.functions.measures import null_as_zero, sum_if
from dockmart.plans.billing.fact import (
    get_billable_picks,
    billing_rows,
    join_picks_to_services,
)
from dockmart.plans.billing.families import BILLING_PREP_KEY
from dockmart.plans.billing.services import unpivot_service_slots, filter_released_lines
from dockmart.sources.replica import Replica, Source


def vas_monthly_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate billable services by site, month, brand and cluster, with brand and month subtotals."""
    dated_rows = billing_rows(spark, source).filter(col("activity_date").isNotNull())
    month_key = [*SITE_KEY, "month"]
    brand_key = [*month_key, "brand"]
    cluster_key = [*brand_key, "vas_cluster"]
    level = classify(
        {"MONTH": grouping("brand") == 1, "BRAND": grouping("vas_cluster") == 1},
        "CLUSTER",
    )
    return (
        dated_rows.withColumn("month", trunc("activity_date", "month"))
        .groupingSets([cluster_key, brand_key, month_key], *cluster_key)
        .agg(
            level.alias("level"),
            count_distinct(*PREP_NUMBER).alias("preps"),
            sum_if("quantity_pre").alias("picked_pieces"),
            sum_if("quantity_fix").alias("billed_pieces"),
        )
        .select("level", *cluster_key, "preps", "picked_pieces", "billed_pieces")
    )


def vas_unbilled_services(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue at risk: services that were released but not fully billed, per mother prep and order."""
    replica = Replica.of(spark, source)
    service_key = ["order_ref", "vas_code"]
    order_lines = filter_released_lines(replica["order_lines"])
    ordered_totals = (
        unpivot_service_slots(order_lines)
        .groupBy(*PREP_KEY, *service_key)
        .agg(sum_if("qty").alias("launched_qty"))
    )
    billed_totals = (
        join_picks_to_services(get_billable_picks(replica), order_lines)
        .groupBy(*BILLING_PREP_KEY, *service_key)
        .agg(
            sum_if("billable_qty").alias("billed_qty"),
            count_distinct(*PREP_NUMBER).alias("billed_preps"),
        )
        .withColumnsRenamed({"billing_year": "prep_year", "billing_no": "prep_no"})
    )
    return (
        ordered_totals.join(billed_totals, [*PREP_KEY, *service_key], "left")
        .withColumns(
            {name: null_as_zero(name) for name in ("billed_qty", "billed_preps")}
        )
        .withColumn("unbilled_qty", col("launched_qty") - col("billed_qty"))
        .filter(col("unbilled_qty") > 0)
    )

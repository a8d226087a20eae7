"""Handling instructions for a prep: outbound flow, value-added services and comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col, count_distinct, when

from dockmart.defaults import MAIN_SITE
from dockmart.domain import PREP_KEY, PREP_GROUPING, PREP_NUMBER, Site
from dockmart.functions.choices import as_flag, map_codes
from dockmart.functions.measures import null_as_zero
from dockmart.functions.text import sorted_texts
from dockmart.operators.joins import lookup_join
from dockmart.plans.billing.families import (
    BILLING_PREP_KEY,
    rename_to_billing_prep_key,
    with_billing_prep,
)
from dockmart.plans.billing.services import (
    filter_released_lines,
    aggregate_service_quantities,
    with_cluster,
)
from dockmart.sources.replica import Replica, Source

# Description of each outbound flow code.
FLOW_DESCRIPTIONS = {
    "C1": "CA",
    "EDO": "Export Doc (GB Malpensa)",
    "ESD": "Export Doc & Stop&Go",
    "EXP": "Export Doc (Internal)",
    "FCA": "FCA/EXW",
    "FES": "EXW - Export Doc & Stop",
    "FEX": "EXW - Export Doc",
    "FOG": "FCA + OK to Ship",
    "FOS": "FCA + OK to Ship & Stop&G",
    "FSG": "FCA + Stop&Go",
    "HAL": "Hallmarking",
    "MTM": "Make to Order, Make to Measure",
    "VAN": "Vanilla",
    "VIN": "Invoice Required",
    "VOK": "OK to Ship",
    "VOS": "Stop & GO & OK to Ship",
    "VSI": "Invoice Required & Stop",
    "VST": "Vanilla Stop & GO",
    "WAN": "do not delete",
    "WTP": "do not delete",
}

COMMENT_SEPARATOR = " | "


def flow_description() -> Column:
    """Map a header's flow code to its description, or null if the code is unknown."""
    return map_codes(col("flow"), FLOW_DESCRIPTIONS)


def with_comment_text(headers: DataFrame) -> DataFrame:
    """Concatenate each header's ``comments`` array into one string and add a ``comment_lines`` count."""
    bodies = col("comment_bodies")
    comment_cols = {
        "comments": when(
            array_size("comments") > 0, array_join(bodies, COMMENT_SEPARATOR)
        ),
        "comment_lines": null_as_zero(array_size(bodies)).cast("bigint"),
    }
    headers_with_bodies = headers.withColumn(
        "comment_bodies", sorted_texts(col("comments"), position="seq", text="body")
    )
    return headers_with_bodies.withColumns(comment_cols).drop("comment_bodies")


def aggregate_services_per_prep(
    headers: DataFrame, replica: Replica, site: Site
) -> DataFrame:
    """Return the distinct service count and minimum service code per header with a picked SKU that has services."""
    preps = with_billing_prep(headers, site.rows(replica["prep_headers"]))
    preps = preps.select(*PREP_KEY, "billing_year", "billing_no", "order_ref")
    picked_lines = (
        site.rows(replica["prep_lines"])
        .filter(col("picked_qty") > 0)
        .select(*PREP_KEY, "sku")
    )
    services = rename_to_billing_prep_key(
        aggregate_service_quantities(
            filter_released_lines(site.rows(replica["order_lines"]))
        )
    )
    service_codes = lookup_join(
        lookup_join(picked_lines, preps, PREP_KEY, "inner"),
        services,
        [*BILLING_PREP_KEY, "order_ref", "sku"],
        "inner",
    )
    summary = service_codes.groupBy(*PREP_GROUPING).agg(
        count_distinct("vas_code").alias("vas_codes"),
        F.min("vas_code").alias("vas_code"),
    )
    return with_cluster(summary, replica["code_lists"])


def with_services(headers: DataFrame, services: DataFrame) -> DataFrame:
    """Left join the output of :func:`aggregate_services_per_prep` to ``headers``, marking matches with ``vas_flag``."""
    vas_cols = {
        "vas_flag": as_flag(col("vas_code").isNotNull()),
        "vas_codes": null_as_zero("vas_codes"),
    }
    return headers.join(services, PREP_KEY, "left").withColumns(vas_cols)


def prep_comments(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Return each prep's comment lines concatenated in line order, without truncation."""
    headers = site.rows(Replica.of(spark, source)["prep_headers"])
    return with_comment_text(headers).select(*PREP_NUMBER, "comments", "comment_lines")


def outbound_vas_summary(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Summarize value-added services as one row per prep, so downstream joins do not fan out."""
    replica = Replica.of(spark, source)
    headers = site.rows(replica["prep_headers"])
    preps = with_services(headers, aggregate_services_per_prep(headers, replica, site))
    return preps.select(
        *PREP_NUMBER, "vas_flag", "vas_codes", "vas_code", "vas_cluster"
    )

"""ERP visibility of stock units, which determines whether they can be sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, lit

from dockmart.defaults import MAIN_SITE
from dockmart.domain import PREP_KEY, RECEIPT_KEY, Site
from dockmart.functions.choices import any_of, classify, null_as_false
from dockmart.operators.joins import lookup_join, salted_lookup_join
from dockmart.plans.entities import get_latest_child_shipments, is_in_parcel
from dockmart.plans.stock.places import is_unreserved, filter_on_hand
from dockmart.sources.replica import Replica, Source

# Qualities, owners and SKUs tracked by the ERP, and the block codes under which stock remains visible to it.
ERP_QUALITIES = [
    "1ST",
    "QIN",
    "TBR",
    "PLO",
    "EQI",
    "RPL",
    "ERP",
    "2ND",
    "SPL",
    "E2P",
    "PPL",
    "EPL",
    "E1P",
    "FRE",
    "FPL",
    "SHO",
    "OVE",
    "DAM",
    "DPL",
    "EDP",
    "FRC",
    "BCN",
]
ERP_OWNERS = [
    "AMG",
    "AMF",
    "AMM",
    "BAG",
    "BAF",
    "BAM",
    "BVG",
    "BVF",
    "BVM",
    "GUG",
    "GUF",
    "GUM",
    "SLG",
    "SLF",
    "SLM",
]
ERP_SKU_PREFIX = "8"
VISIBLE_BLOCKS = ["PTW", "RMQ"]


def with_visibility(units: DataFrame, replica: Replica) -> DataFrame:
    """Add the receipt's delivery references, ``notified_at``, ``invoiced_flag`` and ``visibility`` to ``units``.

    A unit is hidden if the ERP has not been notified of it yet, if it has been invoiced, or if the ERP does
    not track its SKU, owner or quality. A null SKU, owner or quality does not by itself hide a unit.
    """
    notified_at = array_min("interface.sent_ts").alias("notified_at")
    receipts = replica["receipts"].select(
        *RECEIPT_KEY, "inbound_ref", "asn", notified_at
    )
    invoiced_preps = get_latest_child_shipments(replica["shipments"]).filter(
        col("invoice_code").isNotNull()
    )
    invoiced_lines = lookup_join(
        replica["prep_lines"], invoiced_preps.select(*PREP_KEY), PREP_KEY, "left_semi"
    )
    invoiced_lines = invoiced_lines.select("line_no", lit(True).alias("line_invoiced"))

    is_invoiced = null_as_false(is_in_parcel() & col("line_invoiced"))
    is_hidden = any_of(
        [
            col("notified_at").isNull() & col("reported_ts").isNull(),
            is_invoiced,
            ~col("sku").startswith(ERP_SKU_PREFIX),
            ~col("owner").isin(ERP_OWNERS),
            ~col("quality").isin(ERP_QUALITIES),
        ]
    )
    rules = {
        "NOT_VISIBLE": is_hidden,
        "VISIBLE_BLOCKED": col("block_code").isin(VISIBLE_BLOCKS),
    }
    with_receipts = salted_lookup_join(
        units, receipts, RECEIPT_KEY, ["stock_id"], placeholder=col("receipt_year") == 0
    )
    return (
        salted_lookup_join(
            with_receipts,
            invoiced_lines,
            ["line_no"],
            ["stock_id"],
            placeholder=is_unreserved(),
        )
        .withColumns(
            {
                "invoiced_flag": is_invoiced.cast("int"),
                "visibility": classify(rules, "VISIBLE"),
            }
        )
        .drop("line_invoiced")
    )


def stock_visibility(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Classify each on-hand unit as visible, visible but blocked, or not visible to the ERP."""
    replica = Replica.of(spark, source)
    units = with_visibility(filter_on_hand(site.rows(replica["stock_units"])), replica)
    return units.select("stock_id", "notified_at", "invoiced_flag", "visibility")

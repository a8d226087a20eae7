"""Item barcodes: latest EAN selection, EAN validation, and grouping of SKUs that share an EAN."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    length,
    rank,
    trim,
)

from dockmart.domain import ITEM_KEY
from dockmart.functions.choices import classify
from dockmart.functions.measures import sum_if
from dockmart.functions.split_time import SplitTime
from dockmart.functions.text import is_digits
from dockmart.operators.graph import connected_components
from dockmart.operators.joins import lookup_join
from dockmart.operators.quality import count_rows_per_key
from dockmart.operators.ranking import first_per_key, max_rows_per_key
from dockmart.plans.stock.places import filter_on_hand
from dockmart.sources.replica import Replica, Source
from dockmart.storage.workspace import materialize

EAN_DIGITS = 13

# Placeholder shared by many items until they are assigned their own EAN.
PLACEHOLDER_EAN = "3617132449729"

# Barcodes are ranked by these raw creation time parts, which are not validated and omit the century.
CREATED_COLUMNS = ["created_yy", "created_mm", "created_dd", "created_hms"]

UPDATED = SplitTime("updated_")


def latest_barcode(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest non-placeholder EAN for each SKU, across all its activities.

    Ties are broken by highest barcode, then lowest activity, then latest update, so the result is
    deterministic across loads.
    """
    assigned_eans = _get_ean13_barcodes(Replica.of(spark, source)).filter(
        col("barcode") != PLACEHOLDER_EAN
    )
    candidates = assigned_eans.withColumn("updated_at", UPDATED.time())
    sort_order = [
        *map(desc, CREATED_COLUMNS),
        desc("barcode"),
        asc("activity"),
        desc("updated_at"),
    ]
    return first_per_key(candidates, ["sku"], sort_order).select(
        "sku", "activity", "barcode", "updated_at"
    )


def latest_barcode_ties(spark: SparkSession, source: Source) -> DataFrame:
    """Return all EANs tied for each SKU's latest creation time, including the placeholder, with the tie count."""
    latest_barcodes = max_rows_per_key(
        _get_ean13_barcodes(Replica.of(spark, source)), ["sku"], CREATED_COLUMNS
    )
    ties = latest_barcodes.select("sku", "activity", "barcode").distinct()
    return lookup_join(
        ties, count_rows_per_key(ties, ["sku"], "tied"), ["sku"], "inner"
    )


def get_item_eans(replica: Replica) -> DataFrame:
    """Return each item's highest ``ean`` in :func:`latest_barcode_ties`, for the stock and inbound facts.

    Items are deduplicated to their latest row first, so the ranking sees only one row per SKU and activity.
    """
    newest_first = [desc(col_name) for col_name in CREATED_COLUMNS]
    latest_per_item = first_per_key(
        _get_ean13_barcodes(replica), ITEM_KEY, [*newest_first, desc("barcode")]
    )
    ranked = latest_per_item.withColumn(
        "place", rank().over(Window.partitionBy("sku").orderBy(newest_first))
    )
    return ranked.filter(col("place") == 1).select(
        *ITEM_KEY, col("barcode").alias("ean")
    )


def barcode_item_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group SKUs that are connected by shared EANs, directly or transitively.

    Such a group indicates a duplicate item or an ambiguous scan. Each SKU is linked only to the minimum
    SKU of its barcode, so the edge count is linear rather than quadratic in the SKUs per barcode.
    """
    sku_barcodes = _get_ean13_barcodes(Replica.of(spark, source)).select(
        "sku", trim("barcode").alias("barcode")
    )
    sku_barcodes = sku_barcodes.filter(
        ~col("barcode").isin("", PLACEHOLDER_EAN)
    ).distinct()
    min_skus = sku_barcodes.groupBy("barcode").agg(F.min("sku").alias("other"))
    edges = lookup_join(sku_barcodes, min_skus, ["barcode"], "inner").select(
        col("sku").alias("node"), "other"
    )
    edges = materialize(edges, "barcode-links")

    # Each barcode produces exactly one self-loop, so counting self-loops gives a group's barcode count.
    nodes = edges.groupBy("node").agg(
        count_if(col("node") == col("other")).alias("barcodes")
    )
    members = nodes.join(connected_components(edges), "node", "left").select(
        col("node").alias("sku"),
        coalesce("component", "node").alias("group_sku"),
        "barcodes",
    )
    group_sizes = members.groupBy("group_sku").agg(
        count("*").alias("group_skus"), sum_if("barcodes").alias("group_barcodes")
    )
    return lookup_join(members.drop("barcodes"), group_sizes, ["group_sku"], "inner")


def unscannable_barcodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SKUs whose latest EAN is invalid as stored, with the affected on-hand quantity."""
    replica = Replica.of(spark, source)
    trimmed_barcode = trim("barcode")
    fault_rules = {
        "NOT_NUMERIC": ~is_digits(trimmed_barcode),
        "WRONG_LENGTH": length(trimmed_barcode) != EAN_DIGITS,
        "WRONG_CHECK_DIGIT": ~_has_valid_check_digit(trimmed_barcode),
        "PADDED": trimmed_barcode != col("barcode"),
    }
    classified = latest_barcode(spark, replica).select(
        "sku", "activity", "barcode", classify(fault_rules).alias("fault")
    )
    stock = (
        filter_on_hand(replica["stock_units"])
        .groupBy("sku")
        .agg(sum_if("qty").alias("pieces_on_hand"))
    )
    return (
        classified.filter(col("fault").isNotNull())
        .join(stock, "sku", "left")
        .fillna({"pieces_on_hand": 0})
    )


def _has_valid_check_digit(ean: Column) -> Column:
    """Check that the EAN's digits, with alternating weights of 1 and 3, sum to a multiple of ten."""
    weighted_digits = (
        ean.substr(i + 1, 1).try_cast("int") * (3 if i % 2 else 1)
        for i in range(EAN_DIGITS)
    )
    return sum(weighted_digits) % 10 == 0


def _get_ean13_barcodes(replica: Replica) -> DataFrame:
    return replica["item_barcodes"].filter(col("id_type") == "EAN13")

"""Received goods with their receipt, put-away and truck timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, when

from dockmart.defaults import MAIN_SITE, OWN_YARD
from dockmart.domain import RECEIPT_KEY, RECEIVED, Site, Yard
from dockmart.functions.measures import sum_if
from dockmart.functions.split_time import SplitTime
from dockmart.functions.times import latest_change
from dockmart.operators.joins import lookup_join
from dockmart.plans.entities import deduplicate_movements
from dockmart.plans.yard.timeline import MILESTONE_COLUMNS, yard_timeline
from dockmart.sources.replica import Replica, Source

# A delivery is keyed by delivery note and shipping notice (ASN); a position is one SKU on one of its supports.
DELIVERY_KEY = ["inbound_ref", "asn"]
POSITION_KEY = [*DELIVERY_KEY, "support", "sku"]

RECEIPT_TIME_COLUMNS = ["received_at", "appointment_at", "put_away_at"]
TRUCK_COLUMNS = [*MILESTONE_COLUMNS, "dock", "plate"]


def filter_receiving_movements(movements: DataFrame, site: Site) -> DataFrame:
    """Return the receiving movements at ``site``, including re-delivered duplicates."""
    return site.rows(movements).filter(col("move_type") == RECEIVED)


def get_received_goods(replica: Replica, site: Site, *extra_columns: str) -> DataFrame:
    """Return deduplicated receiving movements with their receipt key, support, SKU, ``qty`` and ``extra_columns``."""
    movements = filter_receiving_movements(replica["stock_movements"], site)
    return deduplicate_movements(
        movements, *RECEIPT_KEY, "support", "sku", "qty", *extra_columns
    )


def get_validated_receipts(replica: Replica, site: Site) -> DataFrame:
    """Return the validated receipts at ``site``. Only their goods count as received."""
    return site.rows(replica["receipts"]).filter(col("validated_cc") != 0)


def inbound_received(
    spark: SparkSession,
    source: Source,
    *,
    site: Site = MAIN_SITE,
    yard: Yard = OWN_YARD,
) -> DataFrame:
    """Sum received quantities by delivery, support, SKU and quality, with receipt, put-away and truck timestamps.

    Interface entries and yard events are aggregated to one row per key before joining, so fan-out cannot
    inflate quantities. The wide receipt and truck data is joined last, just before the final aggregation.
    """
    replica = Replica.of(spark, source)
    receipts = get_validated_receipts(replica, site)
    put_aways = (
        receipts.select(*RECEIPT_KEY, inline("interface"))
        .groupBy(*RECEIPT_KEY, "support")
        .agg(F.max("put_away_ts").alias("put_away_at"))
    )
    is_confirmed = ~col("validated_flag").eqNullSafe("0")
    arrivals = lookup_join(
        receipts, yard_timeline(spark, replica, yard=yard), ["appointment"]
    ).select(
        *RECEIPT_KEY,
        *DELIVERY_KEY,
        *TRUCK_COLUMNS,
        when(is_confirmed, SplitTime("validated_").time()).alias("received_at"),
        SplitTime("planned_").time().alias("appointment_at"),
        col("change_ts").alias("receipt_change"),
    )
    received_goods = lookup_join(
        get_received_goods(replica, site, "quality", "change_ts"),
        put_aways,
        [*RECEIPT_KEY, "support"],
    )
    return (
        lookup_join(received_goods, arrivals, RECEIPT_KEY, "inner")
        .groupBy(*POSITION_KEY, "quality")
        .agg(
            sum_if("qty").alias("received_qty"),
            *(F.max(name).alias(name) for name in RECEIPT_TIME_COLUMNS),
            *(F.min(name).alias(name) for name in TRUCK_COLUMNS),
            F.max(latest_change("change_ts", "receipt_change")).alias("last_change"),
        )
    )

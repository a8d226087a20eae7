"""The inbound fact: expected versus received quantity per support and item."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dockmart.defaults import MAIN_SITE, MONTH_WINDOW, OWN_YARD
from dockmart.domain import ITEM_KEY, RECEIPT_KEY, Site, Yard
from dockmart.functions.measures import sum_if
from dockmart.functions.periods import ChangeWindow
from dockmart.functions.text import hash_key, concat_columns
from dockmart.functions.times import latest_change, timestamp_ntz_literal
from dockmart.operators.joins import (
    filter_row_or_parent_changed,
    lookup_join,
    semi_join,
)
from dockmart.operators.reshape import union_by_name
from dockmart.plans.inbound.received import (
    POSITION_KEY,
    RECEIPT_TIME_COLUMNS,
    TRUCK_COLUMNS,
    inbound_received,
    filter_receiving_movements,
)
from dockmart.plans.items.barcodes import get_item_eans
from dockmart.sources.replica import Replica, Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import publish_table
from dockmart.storage.workspace import Stage

# The position key columns available on a movement; the rest come from its receipt.
GOODS_KEY = ["support", "sku"]

_ITEM_COLUMNS = ["model", "colour", "size_code", "category", "subcategory"]

INBOUND_LAYOUT = Layout(
    (
        *columns("string", *POSITION_KEY, "fact_key", "quality"),
        *columns("bigint", "forecast_qty", "actual_qty"),
        *columns("string", "ean", *_ITEM_COLUMNS, "plate", "dock"),
        *columns("timestamp_ntz", "gate_in", "bay_in", "bay_out", "gate_out"),
        *columns("timestamp_ntz", "received_at", "put_away_at", "appointment_at"),
        *columns("string", "building", "is_deleted"),
        Field("updated_ts", "timestamp_ntz"),
    )
)


def inbound_rows(
    spark: SparkSession,
    source: Source,
    *,
    site: Site = MAIN_SITE,
    yard: Yard = OWN_YARD,
) -> DataFrame:
    """Build the inbound fact rows: one per position that was expected, received or both."""
    replica = Replica.of(spark, source)
    expected = site.rows(replica["expected_inbound"]).select(
        *POSITION_KEY, "qty", col("change_ts").alias("last_change")
    )
    positions = (
        union_by_name(
            [expected, inbound_received(spark, replica, site=site, yard=yard)]
        )
        .groupBy(*POSITION_KEY)
        .agg(
            sum_if("qty").alias("forecast_qty"),
            sum_if("received_qty").alias("actual_qty"),
            *(
                F.max(name).alias(name)
                for name in ("quality", *RECEIPT_TIME_COLUMNS, *TRUCK_COLUMNS)
            ),
            latest_change(F.max("last_change")).alias("updated_ts"),
        )
    )
    items = (
        replica["item_master"]
        .filter(col("activity") == site.activity)
        .join(get_item_eans(replica), ITEM_KEY, "left")
        .select("sku", "ean", *_ITEM_COLUMNS)
    )
    business_key = concat_columns(
        ["sku", "quality", "support", "inbound_ref"], "-", null_as="NA"
    )
    derived_columns = {
        "fact_key": hash_key(
            f"{site.building}-{site.depot}-{site.activity}/", business_key
        ),
        "building": lit(site.building),
        "is_deleted": lit("0"),
    }
    return (
        lookup_join(positions, items, ["sku"])
        .withColumns(derived_columns)
        .select(INBOUND_LAYOUT.names)
    )


def inbound_rows_since(replica: Replica, since: datetime, stage: Stage) -> DataFrame:
    """Build inbound rows for goods with an expected line, movement or receipt that changed at or after ``since``."""
    is_changed = col("change_ts") >= timestamp_ntz_literal(since)
    expected = MAIN_SITE.rows(replica["expected_inbound"])
    received = filter_receiving_movements(replica["stock_movements"], MAIN_SITE)
    receipts = stage(replica["receipts"].filter(is_changed).select(*RECEIPT_KEY))
    change_sets = [
        expected.filter(is_changed),
        received.filter(is_changed),
        semi_join(received, receipts, RECEIPT_KEY),
    ]
    affected_keys = stage(
        union_by_name(df.select(*GOODS_KEY) for df in change_sets).distinct()
    )

    expected, received = (
        semi_join(df, affected_keys, GOODS_KEY, nulls_match=True)
        for df in (expected, received)
    )
    received = stage(received)
    receipts = stage(semi_join(replica["receipts"], received, RECEIPT_KEY))
    filtered_replica = (
        replica.replacing(
            expected_inbound=expected, stock_movements=received, receipts=receipts
        )
        .narrowed(["yard_history"], to=receipts, on=["appointment"])
        .narrowed(["item_master", "item_barcodes"], to=affected_keys, on=["sku"])
    )
    return inbound_rows(affected_keys.sparkSession, filtered_replica)


def inbound_fact(
    spark: SparkSession,
    source: Source,
    *,
    site: Site = MAIN_SITE,
    yard: Yard = OWN_YARD,
    target: str | None = None,
) -> DataFrame:
    """Build the inbound fact and publish it as the table at ``target``."""
    return publish_table(
        inbound_rows(spark, source, site=site, yard=yard),
        INBOUND_LAYOUT,
        target,
        "inbound-fact",
    )


def inbound_window(
    spark: SparkSession,
    source: Source,
    *,
    window: ChangeWindow = MONTH_WINDOW,
    site: Site = MAIN_SITE,
    yard: Yard = OWN_YARD,
) -> DataFrame:
    """Build inbound rows using only the records that changed within ``window``.

    An expected line is included if it changed in the window, and a movement if it or its receipt did. Quantities
    can therefore be partial, and the expected or received quantity is 0 when none of its rows qualify.
    """
    replica = Replica.of(spark, source)
    if window.enabled:
        movements = filter_receiving_movements(replica["stock_movements"], site)
        receipts = site.rows(replica["receipts"])
        replica = replica.replacing(
            expected_inbound=replica["expected_inbound"].filter(
                window.holds("change_ts")
            ),
            stock_movements=filter_row_or_parent_changed(
                movements, receipts, RECEIPT_KEY, window
            ),
        )
    return inbound_rows(spark, replica, site=site, yard=yard).filter(
        window.holds("updated_ts")
    )

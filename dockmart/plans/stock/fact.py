"""The stock fact table: one row per on-hand unit with its location, item, receipt, barcode and visibility."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from dockmart.defaults import MAIN_SITE, MONTH_WINDOW
from dockmart.domain import ITEM_KEY, PREP_KEY, RECEIPT_KEY, Site
from dockmart.functions.choices import all_not_null
from dockmart.functions.measures import count_distinct_if, null_as_zero, sum_if
from dockmart.functions.periods import NO_WINDOW, ChangeWindow
from dockmart.functions.text import concat_columns, format_document_number
from dockmart.functions.times import timestamp_ntz_literal
from dockmart.operators.joins import semi_join
from dockmart.plans.entities import is_in_parcel, storage_entry, with_item_columns
from dockmart.plans.items.barcodes import get_item_eans
from dockmart.plans.stock.places import (
    STOCK_POSITION_KEY,
    is_unreserved,
    location,
    filter_on_hand,
    physical_building,
    storage_area,
)
from dockmart.plans.stock.visibility import with_visibility
from dockmart.sources.replica import Replica, Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import publish_table
from dockmart.storage.workspace import Stage, materialize

_ITEM_TEXT_COLUMNS = [
    "sku_type",
    "model",
    "colour",
    "size_code",
    "category",
    "subcategory",
    "description",
    "brand_code",
]

STOCK_LAYOUT = Layout(
    (
        Field("stock_id", "bigint"),
        *columns("string", "support", "sku", "quality", "owner", "location"),
        Field("qty", "bigint"),
        *columns(
            "string",
            "inbound_date",
            "receipt_id",
            "inbound_ref",
            "asn",
            "reserved",
            "ean",
        ),
        *columns(
            "string",
            "aisle",
            "location_type",
            "building",
            "building_physical",
            "storage_area",
        ),
        Field("visibility"),
        Field("invoiced_flag", "int"),
        *columns("string", *_ITEM_TEXT_COLUMNS),
        Field("weight", "decimal(18,3)"),
        Field("weight_uom"),
        Field("volume", "decimal(18,3)"),
        *columns("string", "storage_family", "prep_family"),
        Field("updated_ts", "timestamp_ntz"),
    )
)


def stock_rows(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Build the stock fact rows: one per on-hand unit with a support, a location and an item master record.

    Items are joined last to avoid carrying their long string columns through the other joins.
    """
    replica = Replica.of(spark, source)
    items = replica["item_master"].join(get_item_eans(replica), ITEM_KEY, "left")
    family_columns = [
        storage_entry()[name].alias(name) for name in ("storage_family", "prep_family")
    ]
    item_columns = [
        *_ITEM_TEXT_COLUMNS,
        "weight",
        "weight_uom",
        "volume",
        "ean",
        *family_columns,
    ]
    return with_item_columns(
        _enrich_stock_units(replica, site), items, *item_columns, how="inner"
    ).select(STOCK_LAYOUT.names)


def stock_rows_since(replica: Replica, since: datetime, stage: Stage) -> DataFrame:
    """Build the stock fact rows for units that changed at or after ``since``."""
    return _build_changed_rows(
        replica, col("change_ts") >= timestamp_ntz_literal(since), MAIN_SITE, stage
    )


def stock_window(
    spark: SparkSession,
    source: Source,
    *,
    window: ChangeWindow = MONTH_WINDOW,
    site: Site = MAIN_SITE,
) -> DataFrame:
    """Build the stock fact rows for units that changed within ``window``."""
    if not window.enabled:
        return stock_rows(spark, source, site=site)
    stage = partial(materialize, purpose="stock-window")
    return _build_changed_rows(
        Replica.of(spark, source), window.holds("change_ts"), site, stage
    )


def stock_fact(
    spark: SparkSession,
    source: Source,
    *,
    window: ChangeWindow = NO_WINDOW,
    site: Site = MAIN_SITE,
    target: str | None = None,
) -> DataFrame:
    """Build the stock fact table and publish it to ``target``."""
    return publish_table(
        stock_window(spark, source, window=window, site=site),
        STOCK_LAYOUT,
        target,
        "stock-fact",
    )


def stock_positions(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Aggregate the stock fact by SKU, location, quality and owner.

    The stock load keeps only the latest unit per position; ``hidden_pieces`` is the quantity it drops.
    """
    replica = Replica.of(spark, source)
    units = with_item_columns(
        _enrich_stock_units(replica, site), replica["item_master"], how="left_semi"
    )
    is_visible = col("visibility") == "VISIBLE"
    positions = units.groupBy(*STOCK_POSITION_KEY).agg(
        count("*").alias("units"),
        count_distinct_if("support").alias("supports"),
        sum_if("qty").alias("pieces"),
        sum_if("qty", is_visible).alias("visible_pieces"),
        sum_if("qty", is_visible & is_unreserved()).alias("free_pieces"),
        F.max(struct("updated_ts", "stock_id", "qty")).alias("newest"),
    )
    latest_unit_columns = {
        "hidden_pieces": col("pieces") - null_as_zero("newest.qty"),
        "newest_stock_id": col("newest.stock_id"),
        "updated_ts": col("newest.updated_ts"),
    }
    return positions.withColumns(latest_unit_columns).drop("newest")


def _build_changed_rows(
    replica: Replica, change_filter: Column, site: Site, stage: Stage
) -> DataFrame:
    """Build fact rows, pushing ``change_filter`` down to the unit scan and pruning lookups to the matching keys."""
    units = stage(
        filter_on_hand(site.rows(replica["stock_units"])).filter(change_filter)
    )
    lines = stage(
        semi_join(
            replica["prep_lines"].select("line_no", *PREP_KEY),
            units.filter(is_in_parcel()),
            ["line_no"],
        )
    )
    filtered_replica = (
        replica.replacing(stock_units=units, prep_lines=lines)
        .narrowed(["receipts"], to=units, on=RECEIPT_KEY)
        .narrowed(["shipments"], to=lines, on=PREP_KEY)
        .narrowed(["item_master", "item_barcodes"], to=units, on=["sku"])
    )
    return stock_rows(units.sparkSession, filtered_replica, site=site)


def _enrich_stock_units(replica: Replica, site: Site) -> DataFrame:
    units = filter_on_hand(site.rows(replica["stock_units"])).filter(
        all_not_null(["support", "location_id"])
    )
    return with_visibility(units, replica).withColumns(
        {
            "location": location(),
            "inbound_date": concat_columns(
                ["created_yy", "created_mm", "created_dd"], "/"
            ),
            "receipt_id": format_document_number("receipt_year", "receipt_no"),
            "reserved": when(is_unreserved(), "NO").otherwise("YES"),
            "building": lit(site.building),
            "building_physical": physical_building(),
            "storage_area": storage_area(),
            "updated_ts": col("change_ts"),
        }
    )

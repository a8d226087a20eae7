"""Item fact table: one row per item, with its barcode, measurements and last change timestamp."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, upper

from dockmart.defaults import MAIN_SITE, MONTH_WINDOW
from dockmart.domain import ITEM_KEY
from dockmart.functions.choices import classify
from dockmart.functions.periods import NO_WINDOW, ChangeWindow
from dockmart.functions.split_time import SplitTime
from dockmart.functions.text import hash_key
from dockmart.functions.times import MIN_TIMESTAMP, latest_change
from dockmart.plans.entities import box_litres, storage_entry
from dockmart.plans.items.barcodes import UPDATED, latest_barcode
from dockmart.sources.replica import Replica, Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import publish_table
from dockmart.storage.workspace import Stage, materialize

ITEM_LAYOUT = Layout(
    (
        *columns(
            "string",
            "sku",
            "activity",
            "fact_key",
            "sku_type",
            "model",
            "colour",
            "size_code",
        ),
        *columns("string", "category", "subcategory", "description", "brand_code"),
        Field("weight", "decimal(18,3)"),
        Field("weight_uom"),
        *columns("decimal(18,3)", "height", "width", "depth", "volume"),
        *columns("string", "fragile_flag", "ean"),
        Field("calculated_volume", "double"),
        *columns("string", "measurement_mode", "storage_family", "is_deleted"),
        Field("updated_ts", "timestamp_ntz"),
    )
)


def item_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build the item fact rows.

    ``updated_ts`` is the latest change to the item, its article information, its storage entry or its barcode,
    so an incremental load detects a change to any of the four.
    """
    replica = Replica.of(spark, source)
    items = replica["item_master"].withColumn("entry", storage_entry())
    measurement_rules = {
        "Cubiscan": col("scanned_flag") == "1",
        "Not Measured": col("volume") == 0,
    }
    derived_cols = {
        "fact_key": upper(hash_key(f"{MAIN_SITE.building}-", col("sku"))),
        "ean": col("barcode"),
        "calculated_volume": box_litres(),
        "measurement_mode": classify(measurement_rules, otherwise="Manual"),
        "storage_family": col("entry.storage_family"),
        "is_deleted": lit("0"),
        "updated_ts": greatest(_item_change_ts(), "updated_at"),
    }
    return (
        items.join(latest_barcode(spark, replica), ITEM_KEY, "left")
        .withColumns(derived_cols)
        .select(ITEM_LAYOUT.names)
    )


def item_rows_since(replica: Replica, since: datetime, stage: Stage) -> DataFrame:
    """Build the item fact rows for SKUs with an item or barcode change at or after ``since``."""
    return _build_changed_rows(replica, ChangeWindow(since, datetime.max), stage)


def item_master_window(
    spark: SparkSession, source: Source, *, window: ChangeWindow = MONTH_WINDOW
) -> DataFrame:
    """Return the item fact rows whose last change falls within ``window``."""
    if not window.enabled:
        return item_rows(spark, source)
    changed_rows = _build_changed_rows(
        Replica.of(spark, source), window, partial(materialize, purpose="item-window")
    )
    return changed_rows.filter(window.holds("updated_ts"))


def item_master_fact(
    spark: SparkSession,
    source: Source,
    *,
    window: ChangeWindow = NO_WINDOW,
    target: str | None = None,
) -> DataFrame:
    """Build the item fact and publish it as the table at ``target``."""
    return publish_table(
        item_master_window(spark, source, window=window),
        ITEM_LAYOUT,
        target,
        "item-fact",
    )


def _build_changed_rows(
    replica: Replica, window: ChangeWindow, stage: Stage
) -> DataFrame:
    items = (
        replica["item_master"]
        .withColumn("entry", storage_entry())
        .select("sku", _item_change_ts().alias("changed"))
    )
    changes = items.union(replica["item_barcodes"].select("sku", UPDATED.time()))
    changed_skus = stage(changes.filter(window.holds("changed")).select("sku"))
    return item_rows(
        changed_skus.sparkSession,
        replica.narrowed(["item_master", "item_barcodes"], to=changed_skus, on=["sku"]),
    )


def _item_change_ts() -> Column:
    """Return the latest change timestamp across an item, its article information and its storage ``entry``."""
    return latest_change(
        "updated_ts",
        SplitTime("info_").time(),
        SplitTime("entry.").time(),
        floor=MIN_TIMESTAMP,
    )

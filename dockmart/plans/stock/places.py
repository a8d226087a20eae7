"""Stock locations, storage areas and buildings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from dockmart.defaults import MAIN_SITE
from dockmart.domain import ON_HAND, Site
from dockmart.functions.choices import classify
from dockmart.functions.measures import count_distinct_if, sum_if
from dockmart.functions.text import concat_columns, starts_with_any
from dockmart.sources.replica import Replica, Source

# Location IDs of the automated storage system.
STATIC_STORE, FLEX_STORE = 3874, 3875

# Merge key for persisted stock tables. It is not unique: several units can share the same key.
STOCK_POSITION_KEY = ["sku", "location", "quality", "owner"]


def filter_on_hand(units: DataFrame) -> DataFrame:
    """Return the stock units that are on hand in the warehouse."""
    return units.filter(col("stock_type") == ON_HAND)


def is_unreserved() -> Column:
    """Return true for units that are not reserved for any prep line."""
    return col("line_no") == 0


def location() -> Column:
    """Concatenate a unit's five location coordinates, returning null if any is null."""
    return concat_columns(["aisle", "loc2", "loc3", "loc4", "loc5"])


def storage_area() -> Column:
    """Classify a unit's location into a storage area using the first matching rule."""
    aisle = col("aisle")
    location_id = col("location_id")
    rules = {
        "SHELVES": starts_with_any(aisle, "1S", "2S", "1T", "2T", "3T"),
        "RACKS": aisle.startswith("0R"),
        "GOH": starts_with_any(aisle, "0G", "1G", "2G", "3G"),
        "DMS_STATIC": location_id == STATIC_STORE,
        "DMS_FLEX": location_id == FLEX_STORE,
        "CONSIGNMENT": aisle.endswith("CD") | aisle.endswith("CS"),
        "DANGEROUS": aisle.startswith("0D"),
        "JEWELRY": starts_with_any(aisle, "0J", "1J", "2J", "3J"),
    }
    return classify(rules, otherwise="OTH")


def physical_building() -> Column:
    """Derive a unit's building from its location ID for automated storage, otherwise from ``loc5``."""
    location_id = col("location_id")
    return classify(
        {"B1": location_id == STATIC_STORE, "B2": location_id == FLEX_STORE},
        col("loc5"),
    )


def stock_storage_areas(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Count on-hand units, pieces, locations, supports and SKUs per storage area and building."""
    units = filter_on_hand(site.rows(Replica.of(spark, source)["stock_units"]))
    return (
        units.filter(col("location_id").isNotNull())
        .groupBy(
            storage_area().alias("storage_area"),
            physical_building().alias("building_physical"),
        )
        .agg(
            count("*").alias("units"),
            sum_if("qty").alias("pieces"),
            count_distinct_if("location_id").alias("locations"),
            count_distinct_if("support").alias("supports"),
            count_distinct_if("sku").alias("skus"),
        )
    )

"""Rules for interpreting the source tables, shared across business areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, desc, get

from dockmart.domain import BLANK, ITEM_KEY, PREP_KEY, PREP_GROUPING, SITE_KEY
from dockmart.functions.split_time import SplitTime
from dockmart.operators.joins import lookup_join
from dockmart.operators.ranking import first_per_key
from dockmart.operators.reshape import union_by_name

# Join key between a prep header and its order-level shipment.
ERP_ORDER_KEY = ["order_ref", "principal", *SITE_KEY]

# When a stock movement took place, and when a prep line was picked.
MOVEMENT_TIME = SplitTime("moved_")
PICK_TIME = SplitTime("pick_")


def filter_child_shipments(shipments: DataFrame) -> DataFrame:
    """Return prep-level shipments, including re-sent ones."""
    return shipments.filter(col("prep_year") != 0)


def filter_mother_shipments(shipments: DataFrame) -> DataFrame:
    """Return order-level shipments, including re-sent ones."""
    return shipments.filter(col("prep_year") == 0)


def get_latest_child_shipments(shipments: DataFrame) -> DataFrame:
    """Return the latest shipment for each prep. A re-sent shipment is a new row with a higher ID."""
    return first_per_key(
        filter_child_shipments(shipments), PREP_GROUPING, [desc("shipment_id")]
    )


def get_latest_mother_shipments(shipments: DataFrame) -> DataFrame:
    """Return the latest order-level shipment for each order."""
    return first_per_key(
        filter_mother_shipments(shipments), ERP_ORDER_KEY, [desc("shipment_id")]
    )


def get_distinct_prep_keys(*tables: DataFrame) -> DataFrame:
    """Return the distinct prep keys across ``tables``."""
    return union_by_name(df.select(*PREP_KEY) for df in tables).distinct()


def deduplicate_movements(movements: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``movement_id`` and ``columns``, dropping re-delivered duplicates.

    Duplicates are identical in every column, so only the ID and the requested columns need to be shuffled.
    """
    return movements.select("movement_id", *columns).distinct()


def get_code_list(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the ``code`` and ``label`` entries of one code list. A code may be listed more than once.

    Code lists do not grow with data volume. Coalescing to one partition lets them be grouped without a shuffle.
    """
    return (
        code_lists.filter(col("list_name") == list_name)
        .select("code", "label")
        .coalesce(1)
    )


def with_item_columns(
    df: DataFrame, items: DataFrame, *columns: Column | str, how: str = "left"
) -> DataFrame:
    """Enrich ``df`` with ``columns`` from ``items``, joined on the item key."""
    return lookup_join(df, items.select(*ITEM_KEY, *columns), ITEM_KEY, how)


def storage_entry() -> Column:
    """Return an item's storage parameters: its first entry with variant '03', or null."""
    return get("storage", (array_position("storage.variant", "03") - 1).cast("int"))


def box_litres() -> Column:
    """Compute an item's volume in litres from its dimensions in centimetres; null if any is missing."""
    height, width, depth = (
        col(dimension).cast("double") for dimension in ("height", "width", "depth")
    )
    return height * width * depth / 1000


def is_cancelled() -> Column:
    """Return whether a header's prep is cancelled: it is empty, or was closed with goods outstanding.

    Evaluates to null when a missing quantity or flag leaves the result undetermined.
    """
    quantity = col("total_qty")
    return (quantity == 0) | ((quantity > 0) & (col("closed_flag") == "1"))


def is_in_parcel() -> Column:
    """Return whether a stock unit is packed in a parcel."""
    return col("parcel") != BLANK

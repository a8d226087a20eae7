"""Warehouse domain definitions shared across jobs: business keys, locations and codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Key columns. A prep is a preparation order; its number is not unique across sites or years.
SITE_KEY = ["depot", "activity"]
PREP_NUMBER = ["prep_year", "prep_no"]
PREP_KEY = [*SITE_KEY, *PREP_NUMBER]
RECEIPT_KEY = [*SITE_KEY, "receipt_year", "receipt_no"]
ITEM_KEY = ["activity", "sku"]

# Reversed prep key for grouping and ranking. Sorts are fast only on the leading column, and depot has low cardinality.
PREP_GROUPING = PREP_KEY[::-1]

# The empty value in the source's fixed-width string columns.
BLANK = " "

# Values of stock_type.
ON_HAND = "200"
SHIPPED = "900"

# The move_type for inbound goods.
RECEIVED = "100"


@dataclass(frozen=True)
class Site:
    """A business activity within a depot, and the building it is assigned to in the fact tables."""

    depot: str
    activity: str
    building: str = "B"

    def rows(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this site's depot and activity."""
        return df.filter(
            (col("depot") == self.depot) & (col("activity") == self.activity)
        )


@dataclass(frozen=True)
class Yard:
    """A truck yard, identified by the yard system's site and depot codes."""

    site: str
    depot: str

    def rows(self, events_df: DataFrame) -> DataFrame:
        """Filter ``events_df`` to events logged in this yard."""
        return events_df.filter(
            (col("yard_site") == self.site) & (col("yard_depot") == self.depot)
        )

"""Prep lines and parcels, aggregated to one row per prep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substring, when

from dockmart.defaults import MAIN_SITE
from dockmart.domain import PREP_KEY, PREP_GROUPING, PREP_NUMBER, SHIPPED, Site
from dockmart.functions.choices import as_flag
from dockmart.functions.measures import value_if, null_as_zero, sum_if
from dockmart.functions.split_time import SplitTime
from dockmart.functions.text import zero_pad
from dockmart.operators.joins import lookup_join
from dockmart.plans.entities import (
    is_in_parcel,
    is_cancelled,
    storage_entry,
    with_item_columns,
)
from dockmart.sources.replica import Replica, Source

# SKU prefix of packaging material, and prep family of items in automated storage.
PACKAGING_SKU_PREFIX = "7"
AUTOMATED_FAMILY = "DMS"

QUANTITY_COLUMNS = [
    "quantity_ordered",
    "quantity_picked",
    "quantity_packed",
    "quantity_dms",
    "parcels_loaded",
    "pieces_loaded",
    "cartons",
]


def aggregate_line_totals(replica: Replica, site: Site) -> DataFrame:
    """Aggregate the lines of known items to one row per prep at ``site``."""
    is_automated = (storage_entry()["prep_family"] == AUTOMATED_FAMILY).alias(
        "automated"
    )
    lines = with_item_columns(
        site.rows(replica["prep_lines"]),
        replica["item_master"],
        "category",
        is_automated,
        how="inner",
    )
    totals = lines.groupBy(*PREP_GROUPING).agg(
        F.max(concat("owner", "quality")).alias("grade"),
        F.sum("ordered_qty").alias("ordered_qty"),
        sum_if("ordered_qty", col("automated")).alias("automated_qty"),
        F.max("category").alias("category"),
        F.min(_wave_label()).alias("wave"),
        F.max(col("sku").startswith(PACKAGING_SKU_PREFIX).cast("int")).alias(
            "packaging_flag"
        ),
        F.max("change_ts").alias("last_change"),
    )
    derived_cols = {
        "owner": substring("grade", 1, 3),
        "quality": substring("grade", 4, 3),
        "wave_code": substring("wave", 18, 3),
    }
    return totals.withColumns(derived_cols).drop("grade")


def aggregate_parcel_totals(replica: Replica, site: Site) -> DataFrame:
    """Count packed, loaded and shipped pieces and parcels per prep at ``site``.

    Pre-aggregating by parcel turns three distinct counts into plain counts, which avoids row expansion.
    """
    is_shipped = col("stock_type").eqNullSafe(SHIPPED)
    is_packed = ~is_shipped & col("location_id").isNotNull() & is_in_parcel()
    status_rules = {
        "packed": is_packed,
        "loaded": is_packed & (col("loaded_flag") == "1"),
        "shipped": is_shipped,
    }

    # A stock unit belongs to the prep of its line, regardless of the site recorded on the unit.
    units = (
        replica["stock_units"].filter(is_packed | is_shipped).drop("depot", "activity")
    )
    lines = site.rows(replica["prep_lines"]).select("line_no", *PREP_KEY)
    parcels = (
        lookup_join(units, lines, ["line_no"], "inner")
        .groupBy(*PREP_KEY, "parcel")
        .agg(
            *(
                F.sum(value_if(null_as_zero("qty"), condition)).alias(status)
                for status, condition in status_rules.items()
            ),
            F.max(value_if("change_ts", is_shipped)).alias("shipped_change"),
        )
    )
    return parcels.groupBy(*PREP_GROUPING).agg(
        *(sum_if(status).alias(f"{status}_pieces") for status in status_rules),
        *(
            count(value_if("parcel", col(status).isNotNull())).alias(
                f"{status}_parcels"
            )
            for status in status_rules
        ),
        F.max("shipped_change").alias("shipped_change"),
    )


def with_quantities(
    headers: DataFrame, replica: Replica, site: Site, *, need_lines: bool = False
) -> DataFrame:
    """Add the output of :func:`aggregate_line_totals` and the quantity columns to ``headers``.

    Packed stock is removed when a prep ships, so from then on its quantities come from the shipped stock.
    """
    is_shipped = col("exit_flag") == "1"

    def choose_quantity(shipped_col: str, unshipped_col: str) -> Column:
        return null_as_zero(
            when(is_shipped, col(shipped_col)).otherwise(col(unshipped_col))
        )

    preps = headers.join(
        aggregate_line_totals(replica, site),
        PREP_KEY,
        "inner" if need_lines else "left",
    )
    return preps.join(
        aggregate_parcel_totals(replica, site), PREP_KEY, "left"
    ).withColumns(
        {
            "quantity_ordered": when(
                is_shipped & (col("closed_flag") == "1"), 0
            ).otherwise(null_as_zero("ordered_qty")),
            "quantity_picked": col("done_qty"),
            "quantity_packed": when(is_shipped, col("done_qty")).otherwise(
                null_as_zero("packed_pieces")
            ),
            "quantity_dms": when(is_cancelled(), 0).otherwise(
                null_as_zero("automated_qty")
            ),
            "parcels_loaded": choose_quantity(
                "shipped_parcels", unshipped_col="loaded_parcels"
            ),
            "pieces_loaded": choose_quantity(
                "shipped_pieces", unshipped_col="loaded_pieces"
            ),
            "cartons": choose_quantity(
                "shipped_parcels", unshipped_col="packed_parcels"
            ),
            "cancelled_flag": as_flag(is_cancelled()),
        }
    )


def prep_line_rollup(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Return each prep's owner, quality, ordered quantity, category, first wave and packaging flag."""
    output_cols = [
        "owner",
        "quality",
        "ordered_qty",
        "category",
        "wave",
        "wave_code",
        "packaging_flag",
        "last_change",
    ]
    return aggregate_line_totals(Replica.of(spark, source), site).select(
        *PREP_NUMBER, *output_cols
    )


def outbound_quantities(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Return each prep's ordered, picked, packed and loaded quantities and its parcel counts."""
    replica = Replica.of(spark, source)
    preps = with_quantities(site.rows(replica["prep_headers"]), replica, site)
    return preps.select(*PREP_NUMBER, *QUANTITY_COLUMNS, "cancelled_flag")


def _wave_label() -> Column:
    """Build the 'CCYY-MM-DD HH:MI code' label for a line assigned to a wave. Labels sort chronologically as strings."""
    wave_time = SplitTime("wave_")
    century, year, month, day = (zero_pad(part, 2) for part in wave_time.date_parts())
    hhmmss = zero_pad(null_as_zero(wave_time.hms()), 6)
    label_parts = [
        century,
        year,
        "-",
        month,
        "-",
        day,
        " ",
        hhmmss.substr(1, 2),
        ":",
        hhmmss.substr(3, 2),
        " ",
    ]
    return when(col("wave_dd") > 0, concat(*map(lit, label_parts), "wave_code"))

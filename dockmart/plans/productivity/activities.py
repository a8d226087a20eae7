"""Daily metrics for each activity: receiving, put-away, picking, packing and shipping.

Each job covers all days unless ``days`` is given. The range filter is applied to the stored numeric date
columns, so a single-day report does not scan the full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    struct,
    substring,
)

from dockmart.defaults import MAIN_SITE
from dockmart.domain import ON_HAND, PREP_KEY, RECEIVED, SHIPPED, Site
from dockmart.functions.choices import classify
from dockmart.functions.measures import (
    count_distinct_if,
    value_if,
    signed_quantity,
    sum_if,
)
from dockmart.functions.periods import DayRange
from dockmart.functions.split_time import SplitTime
from dockmart.operators.joins import lookup_join, anti_join
from dockmart.plans.entities import (
    MOVEMENT_TIME,
    PICK_TIME,
    deduplicate_movements,
    is_in_parcel,
    with_item_columns,
)
from dockmart.sources.replica import Replica, Source

# The item family for garments on hangers, and the quality codes for samples.
HANGING = "CAPO_A"
SAMPLE_QUALITIES = ["T49", "ZAL"]

# Journal codes: move types, the recount reason and the packing bench program.
ADJUSTED, RECOUNT = "220", "250"
PUT_AWAY, TRANSFER = "010", "020"
PACKING_MOVE_TYPES = ["330", "340"]
PACKING_PROGRAM = "HLLG65"

# Put-away origins (zone and lane): the rail for hanging garments and the two groups of carton lanes.
HANGING_ORIGIN = "RECVGOH"
CARTON_ORIGINS_A = ["LANE001", "LANE003", "RECVA", "QC  IN"]
CARTON_ORIGINS_C = ["RECVMUL", "RECVRET", "RECVHV"]

# Pick types, and the workshops grouped into one area when counting whole-support picks.
WHOLE_SUPPORT = "002"
PICK_AND_PACK = "003"
PIECE_PICK = "004"
SUPPORT_WORKSHOPS = {
    "manual": ["300", "000"],
    "bench": ["400"],
    "sorter": ["100", "105"],
}


def daily_receiving(
    spark: SparkSession, source: Source, *, days: DayRange | None = None
) -> DataFrame:
    """Count the hanging garments, flat cartons and samples unloaded per day, net of same-day recounts.

    Each distinct receipt entry of a unit contributes the unit's full net quantity for the day. Grouping sets
    aggregate pieces by unit and cartons by carton, so the journal is scanned only once.
    """
    replica = Replica.of(spark, source)
    is_receipt = col("move_type") == RECEIVED
    is_recount = (col("move_type") == ADJUSTED) & (col("reason") == RECOUNT)
    receiving_movements = replica["stock_movements"].filter(
        (is_receipt | is_recount) & col("stock_id").isNotNull()
    )
    entry_columns = ["quality", "badge", "support", "sku", "qty"]
    selected_columns = [
        "day",
        "stock_id",
        "activity",
        *entry_columns,
        is_receipt.alias("received"),
        signed_quantity().alias("net"),
    ]
    movements = with_item_columns(
        deduplicate_movements(
            MOVEMENT_TIME.dated(receiving_movements, days), *selected_columns
        ),
        replica["item_master"],
        "family",
    )
    entry = value_if(
        struct("family", *entry_columns), col("received") & col("family").isNotNull()
    )
    entries = movements.groupBy("day", "stock_id", entry.alias("entry")).agg(
        sum_if("net").alias("net")
    )

    is_sample = col("entry.quality").isin(SAMPLE_QUALITIES)
    is_hanging = col("entry.family") == HANGING
    is_flat = ~is_sample & ~is_hanging & col("entry.support").isNotNull()
    subtotals = (
        entries.withColumn(
            "carton",
            value_if(struct("entry.quality", "entry.family", "entry.support"), is_flat),
        )
        .groupingSets(
            [["day", "stock_id"], ["day", "carton"]], "day", "stock_id", "carton"
        )
        .agg(
            count("entry").alias("entries"),
            (sum_if("net") * count_if(~is_sample & is_hanging)).alias("hanging"),
            (sum_if("net") * count_if(is_sample)).alias("samples"),
        )
    )
    is_unit_level = col("stock_id").isNotNull()
    return (
        subtotals.filter(col("entries") > 0)
        .groupBy("day")
        .agg(
            sum_if("hanging", is_unit_level).alias("unloading_goh"),
            count("carton").alias("flat_cartons"),
            sum_if("samples", is_unit_level).alias("samples_units"),
        )
    )


def daily_put_away(
    spark: SparkSession,
    source: Source,
    *,
    days: DayRange | None = None,
    site: Site = MAIN_SITE,
) -> DataFrame:
    """Count the garments and cartons put away per day by origin, and the boxes moved off the mezzanine.

    These movements apply to a whole support, so garment counts come from the stock on that support.
    """
    replica = Replica.of(spark, source)
    movements = MOVEMENT_TIME.dated(
        replica["stock_movements"].filter(col("move_type").isin(PUT_AWAY, TRANSFER)),
        days,
    )
    is_put_away = (col("move_type") == PUT_AWAY) & (col("depot") == site.depot)
    is_from_mezzanine = (
        (col("zone") == "MZN")
        & (col("done_flag") == "1")
        & (substring("to_aisle", 2, 1) == "C")
    )
    origin = value_if(concat("zone", "lane"), is_put_away)
    supports = (
        deduplicate_movements(
            movements,
            "day",
            "support",
            origin.alias("origin"),
            is_from_mezzanine.alias("mezzanine"),
        )
        .groupBy("day", "support", "origin")
        .agg(count("*").alias("moves"), F.max("mezzanine").alias("mezzanine"))
    )
    garments_by_support = (
        replica["stock_units"]
        .filter((col("quality") != "STD") & ~col("stock_type").eqNullSafe(SHIPPED))
        .groupBy("support")
        .agg(sum_if("qty").alias("garments"))
    )
    return (
        lookup_join(supports, garments_by_support, ["support"])
        .groupBy("day")
        .agg(
            sum_if(
                col("moves") * col("garments"), col("origin") == HANGING_ORIGIN
            ).alias("put_away_goh"),
            count(value_if("support", col("origin").isin(CARTON_ORIGINS_A))).alias(
                "cartons_a"
            ),
            count(value_if("support", col("origin").isin(CARTON_ORIGINS_C))).alias(
                "cartons_c"
            ),
            count_distinct_if("support", col("mezzanine")).alias("mezzanine_boxes"),
        )
    )


def daily_picking(
    spark: SparkSession,
    source: Source,
    *,
    days: DayRange | None = None,
    site: Site = MAIN_SITE,
) -> DataFrame:
    """Count the pieces and whole supports picked per day, by pick type, workshop and item family."""
    replica = Replica.of(spark, source)
    pick_type = col("pick_type")
    workshop = col("workshop")
    family = col("family")
    is_picked = (col("pick_done") == "1") & (col("pick_void") == "0")
    lines = site.rows(replica["prep_lines"]).filter(
        is_picked & pick_type.isin(WHOLE_SUPPORT, PICK_AND_PACK, PIECE_PICK)
    )
    picks = (
        PICK_TIME.dated(lines, days)
        .withColumn("support", value_if("pick_support", pick_type == WHOLE_SUPPORT))
        .groupBy("day", "activity", "sku", "pick_type", "workshop", "support")
        .agg(sum_if("picked_qty").alias("pieces"))
    )

    def sum_pieces(
        type_code: str, workshops: list[str], item_filter: Column | bool = True
    ) -> Column:
        return sum_if(
            "pieces", (pick_type == type_code) & workshop.isin(workshops) & item_filter
        )

    area = classify(
        {name: workshop.isin(codes) for name, codes in SUPPORT_WORKSHOPS.items()}
    )
    is_whole_support = area.isNotNull() & col("support").isNotNull()
    return (
        with_item_columns(picks, replica["item_master"], "family")
        .groupBy("day")
        .agg(
            sum_pieces(PIECE_PICK, ["100", "105"]).alias("pick_sorter"),
            sum_pieces(PIECE_PICK, ["300", "305"], family == HANGING).alias(
                "picking_goh"
            ),
            sum_pieces(PIECE_PICK, ["300", "305"], family != HANGING).alias(
                "pick_manual"
            ),
            sum_pieces(PICK_AND_PACK, ["100"]).alias("sorter_packed"),
            sum_pieces(PICK_AND_PACK, ["400"], family == "CAPO_S").alias("pack_400_s"),
            sum_pieces(PICK_AND_PACK, ["400"], family == "CAPO_V").alias("pack_400_v"),
            count_distinct_if(
                struct(area.alias("area"), "sku", "support"), is_whole_support
            ).alias("whole_supports"),
        )
    )


def daily_packing(
    spark: SparkSession,
    source: Source,
    *,
    days: DayRange | None = None,
    site: Site = MAIN_SITE,
) -> DataFrame:
    """Return the net pieces packed per day and SKU, excluding cancelled parcels and reversed packing."""
    replica = Replica.of(spark, source)
    packing_movements = site.rows(replica["stock_movements"]).filter(
        col("move_type").isin(PACKING_MOVE_TYPES)
        & (col("stock_type") == ON_HAND)
        & (col("program") == PACKING_PROGRAM)
        & (col("parcel") == col("support"))
    )
    cancelled_parcels = site.rows(replica["prep_headers"]).select(
        explode("cancelled_parcels").alias("parcel")
    )
    valid_movements = anti_join(
        MOVEMENT_TIME.dated(packing_movements, days), cancelled_parcels, ["parcel"]
    )
    net_quantities = (
        deduplicate_movements(
            valid_movements, "day", "activity", "sku", signed_quantity().alias("net")
        )
        .groupBy("day", "activity", "sku")
        .agg(sum_if("net").alias("net_qty"))
        .filter(col("net_qty") != 0)
    )
    return with_item_columns(net_quantities, replica["item_master"], "family").select(
        "day", "sku", "family", "net_qty"
    )


def daily_shipping(
    spark: SparkSession, source: Source, *, days: DayRange | None = None
) -> DataFrame:
    """Count the parcels, preps and pieces shipped per day, for preps with an order reference."""
    replica = Replica.of(spark, source)
    shipped_units = replica["stock_units"].filter(
        (col("stock_type") == SHIPPED) & is_in_parcel()
    )
    units = (
        SplitTime("created_")
        .dated(shipped_units, days)
        .select("day", "line_no", "parcel", "qty")
    )
    preps_with_order = (
        replica["prep_headers"].filter(col("order_ref").isNotNull()).select(*PREP_KEY)
    )
    lines = lookup_join(
        replica["prep_lines"].select("line_no", *PREP_KEY),
        preps_with_order,
        PREP_KEY,
        "left_semi",
    )
    return (
        lookup_join(units, lines, ["line_no"], "inner")
        .groupBy("day")
        .agg(
            count_distinct_if("parcel").alias("shipped_parcels"),
            count_distinct(*PREP_KEY).alias("shipped_preps"),
            sum_if("qty").alias("shipped_pieces"),
        )
    )

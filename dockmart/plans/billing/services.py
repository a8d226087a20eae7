"""Value-added services (VAS) ordered by customers, parsed from the 25 slot columns of their order lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, replace, split_part, substring, trim

from dockmart.domain import BLANK, PREP_KEY
from dockmart.operators.joins import lookup_join
from dockmart.operators.reshape import unpivot_slots
from dockmart.plans.entities import get_code_list
from dockmart.sources.replica import Replica, Source
from dockmart.sources.schemas import SERVICE_SLOTS

# A slot starts with a service code of this many characters; free text follows.
CODE_WIDTH = 7

ORDER_POSITION_KEY = [*PREP_KEY, "order_ref", "order_pos", "sku"]


def filter_released_lines(order_lines: DataFrame) -> DataFrame:
    """Return the order lines that have been released to the warehouse."""
    return order_lines.filter(col("launch_status") != BLANK)


def consolidate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order position and set of slots. The source splits a position across several rows."""
    return order_lines.groupBy(*ORDER_POSITION_KEY, *SERVICE_SLOTS).agg(
        F.sum("qty").alias("qty"),
        count("*").alias("source_rows"),
        F.max("change_ts").alias("change_ts"),
    )


def unpivot_service_slots(order_lines: DataFrame) -> DataFrame:
    """Unpivot to one row per line and slot that contains a code, adding ``slot``, ``slot_text`` and ``vas_code``."""
    slots = unpivot_slots(
        order_lines, SERVICE_SLOTS, position="slot", value="slot_text"
    )
    parsed_slots = slots.withColumn(
        "vas_code", trim(substring("slot_text", 1, CODE_WIDTH))
    )
    return parsed_slots.filter(col("vas_code") != "")


def aggregate_service_quantities(order_lines: DataFrame) -> DataFrame:
    """Return the total quantity and latest change timestamp per prep, order, SKU and service code."""
    return (
        unpivot_service_slots(order_lines)
        .groupBy(*PREP_KEY, "order_ref", "sku", "vas_code")
        .agg(
            F.sum("qty").alias("launched_qty"), F.max("change_ts").alias("last_change")
        )
    )


def cluster_of(label: Column) -> Column:
    """Parse the billing cluster from a label like 'gift wrap (#REBOXING)'; return '' if it has none."""
    return replace(split_part(label, lit("#"), lit(2)), lit(")"))


def with_cluster(
    df: DataFrame,
    code_lists: DataFrame,
    parse_cluster: Callable[[Column], Column] = cluster_of,
) -> DataFrame:
    """Add ``vas_cluster`` by looking up ``vas_code``. Duplicate codes resolve to the maximum cluster value."""
    clusters = (
        get_code_list(code_lists, "VAS")
        .groupBy(trim("code").alias("vas_code"))
        .agg(F.max(parse_cluster(col("label"))).alias("vas_cluster"))
    )
    return lookup_join(df, clusters, ["vas_code"])


def order_line_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each populated service slot of the released order lines, after consolidating rows by position."""
    lines = consolidate_order_lines(
        filter_released_lines(Replica.of(spark, source)["order_lines"])
    )
    slots = unpivot_service_slots(lines).withColumnRenamed("change_ts", "last_change")
    return slots.select(
        *ORDER_POSITION_KEY,
        "slot",
        "vas_code",
        "slot_text",
        "qty",
        "source_rows",
        "last_change",
    )


def vas_service_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the released quantity and billing cluster per mother prep, order, SKU and service."""
    replica = Replica.of(spark, source)
    services = with_cluster(
        aggregate_service_quantities(filter_released_lines(replica["order_lines"])),
        replica["code_lists"],
    )
    return services.select(
        *PREP_KEY,
        "order_ref",
        "sku",
        "vas_code",
        "launched_qty",
        "vas_cluster",
        "last_change",
    )

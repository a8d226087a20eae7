"""Traceability of received goods to their current state, for recalls and claims against suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dockmart.domain import (
    PREP_KEY,
    PREP_NUMBER,
    RECEIPT_KEY,
    RECEIVED,
    SHIPPED,
    SITE_KEY,
)
from dockmart.functions.choices import classify, all_not_null
from dockmart.functions.measures import value_if, sum_if
from dockmart.functions.split_time import SplitTime
from dockmart.operators.joins import lookup_join, salted_lookup_join
from dockmart.operators.reshape import union_by_name
from dockmart.plans.entities import deduplicate_movements
from dockmart.plans.stock.places import is_unreserved
from dockmart.sources.replica import Replica, Source

_RECEIPT_SKU_KEY = [*RECEIPT_KEY, "sku"]


def receipt_recall_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored, reserved and shipped quantities per receipt and SKU, with their prep and customer.

    Any received quantity that no stock unit accounts for is 'UNTRACED', so the totals reconcile with the receiving
    movements. The untraced quantity is negative when the stock units hold more than was received.
    """
    replica = Replica.of(spark, source)
    units, movements = (
        replica[table].filter(all_not_null(_RECEIPT_SKU_KEY))
        for table in ("stock_units", "stock_movements")
    )
    traces = union_by_name(
        [_trace_stock_units(units, replica), _get_untraced_balances(units, movements)]
    )
    return lookup_join(
        traces,
        replica["receipts"].select(*RECEIPT_KEY, "inbound_ref"),
        RECEIPT_KEY,
        "inner",
    ).select(
        *_RECEIPT_SKU_KEY,
        "state",
        *PREP_NUMBER,
        "inbound_ref",
        "customer",
        "order_ref",
        "pieces",
        "left_on",
    )


def _trace_stock_units(units: DataFrame, replica: Replica) -> DataFrame:
    lines = replica["prep_lines"].filter(~is_unreserved()).select("line_no", *PREP_KEY)
    is_shipped = col("stock_type") == SHIPPED
    state = classify(
        {"SHIPPED": is_shipped, "RESERVED": col("prep_no").isNotNull()},
        otherwise="STORED",
    )
    totals = (
        salted_lookup_join(
            units,
            lines,
            [*SITE_KEY, "line_no"],
            ["stock_id"],
            placeholder=is_unreserved(),
        )
        .groupBy(*_RECEIPT_SKU_KEY, state.alias("state"), *PREP_NUMBER)
        .agg(
            sum_if("qty").alias("pieces"),
            F.max(value_if(SplitTime("created_").day(), is_shipped)).alias("left_on"),
        )
    )
    return salted_lookup_join(
        totals,
        replica["prep_headers"].select(*PREP_KEY, "customer", "order_ref"),
        PREP_KEY,
        _RECEIPT_SKU_KEY,
    )


def _get_untraced_balances(units: DataFrame, movements: DataFrame) -> DataFrame:
    received = deduplicate_movements(
        movements.filter(col("move_type") == RECEIVED), *_RECEIPT_SKU_KEY, "qty"
    )
    received_and_traced = union_by_name(
        [received, units.select(*_RECEIPT_SKU_KEY, col("qty").alias("traced"))]
    )
    balances = received_and_traced.groupBy(*_RECEIPT_SKU_KEY).agg(
        (sum_if("qty") - sum_if("traced")).alias("pieces")
    )
    return balances.filter(col("pieces") != 0).withColumn("state", lit("UNTRACED"))

"""ERP attributes of a prep, taken from the order-level (mother) and prep-level (child) shipments.

The two shipments often conflict, so each attribute has its own precedence rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, when

from dockmart.defaults import MAIN_SITE
from dockmart.domain import PREP_KEY, PREP_NUMBER, Site
from dockmart.functions.choices import null_as_false
from dockmart.functions.text import format_document_number
from dockmart.functions.times import format_time, placeholder_as_null
from dockmart.operators.joins import lookup_join
from dockmart.plans.entities import (
    ERP_ORDER_KEY,
    get_latest_child_shipments,
    is_cancelled,
    get_latest_mother_shipments,
)
from dockmart.sources.replica import Replica, Source


def with_shipments(headers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Join the latest shipments to ``headers``, prefixing their columns with ``child_`` and ``mother_``."""

    def prefix_columns(df: DataFrame, join_key: list[str], prefix: str) -> DataFrame:
        return df.selectExpr(
            *join_key, *(f"{name} AS {prefix}_{name}" for name in df.columns)
        )

    preps = lookup_join(
        headers,
        prefix_columns(get_latest_mother_shipments(shipments), ERP_ORDER_KEY, "mother"),
        ERP_ORDER_KEY,
    )
    return preps.join(
        prefix_columns(get_latest_child_shipments(shipments), PREP_KEY, "child"),
        PREP_KEY,
        "left",
    )


def with_transmission(headers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add ``transmitted_at``, the time of the latest message sent for each prep and its order."""
    join_key = ["prep_code", "order_ref", "depot"]
    messages = shipments.select("depot", "order_ref", inline("transmissions"))
    latest_transmissions = messages.groupBy(*join_key).agg(
        F.max("sent_ts").alias("transmitted_at")
    )
    keyed_headers = headers.withColumn(
        "prep_code", format_document_number("prep_year", "prep_no", separator="")
    )
    return keyed_headers.join(latest_transmissions, join_key, "left").drop("prep_code")


def coalesce_mother_child(name: str) -> Column:
    """Return the mother shipment's value, falling back to the child's if it is null."""
    return coalesce(f"mother_{name}", f"child_{name}")


def coalesce_child_mother(name: str) -> Column:
    """Return the child shipment's value, falling back to the mother's if it is null."""
    return coalesce(f"child_{name}", f"mother_{name}")


def effective_shipment_value(name: str) -> Column:
    """Return the child shipment's value (even if null) when a child exists, otherwise the mother's."""
    return when(_has_child(), col(f"child_{name}")).otherwise(col(f"mother_{name}"))


def first_valid_timestamp(name: str) -> Column:
    """Return the mother shipment's timestamp, falling back to the child's if it is null or a placeholder."""
    return coalesce(
        placeholder_as_null(col(f"mother_{name}")),
        placeholder_as_null(col(f"child_{name}")),
    )


def order_attributes() -> dict[str, Column]:
    """Return the order attribute expressions for the output of :func:`with_shipments`."""
    return {
        "brand": coalesce_mother_child("principal"),
        "erp_order": coalesce_mother_child("order_ref"),
        **{
            name: coalesce_mother_child(name)
            for name in ("country", "channel", "route", "priority", "hallmark_flag")
        },
        **{
            name: coalesce_child_mother(name)
            for name in ("delivery_block", "urgent_flag")
        },
        **{
            name: effective_shipment_value(name)
            for name in ("external_id", "invoice_code")
        },
        "erp_carrier": col("mother_erp_carrier"),
        "customs_area": when(coalesce_mother_child("eu_flag") == "1", "CEE").otherwise(
            "EXTRA"
        ),
    }


def plan_dates() -> dict[str, Column]:
    """Return the planned date expressions for the output of :func:`with_shipments`. Placeholders become null."""
    timestamps = {
        "integration": placeholder_as_null(coalesce_mother_child("created_ts")),
        "planned_packing": first_valid_timestamp("plan_pack_ts"),
        "latest_packing": first_valid_timestamp("latest_pack_ts"),
    }
    date_columns = {}
    for name, timestamp in timestamps.items():
        date_columns |= {
            f"{name}_date": timestamp.cast("date"),
            f"{name}_time": format_time(timestamp),
        }
    return date_columns | {
        "pickup_date": first_valid_timestamp("pickup_ts").cast("date"),
        "recalculated_pickup": placeholder_as_null(
            coalesce_mother_child("recalc_pickup_ts")
        ),
        "delivery_date": placeholder_as_null(
            effective_shipment_value("delivery_ts")
        ).cast("date"),
    }


def milestones() -> dict[str, Column]:
    """Return the packed, shipped, invoiced and cancel timestamps for the output of :func:`with_shipments`.

    The ERP stamps a cancel message with the packing time. For ``cancel_at``, a prep with no child shipment
    inherits the order's packing time even before packing is confirmed, unless the prep is cancelled.
    """
    is_packed, is_shipped = (
        null_as_false(effective_shipment_value(flag) != 0)
        for flag in ("packed_flag", "shipped_flag")
    )
    packing_time = placeholder_as_null(effective_shipment_value("packed_ts"))
    inherits_order_time = ~_has_child() & ~null_as_false(is_cancelled())
    return {
        "packed_at": when(is_packed, packing_time),
        "shipped_at": when(
            is_shipped, placeholder_as_null(effective_shipment_value("shipped_ts"))
        ),
        "invoiced_at": placeholder_as_null(effective_shipment_value("invoice_ts")),
        "cancel_at": when(is_packed | inherits_order_time, packing_time),
    }


def shipment_attributes(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Resolve each prep's brand, destination, channel, priority, blocks and document numbers by precedence."""
    replica = Replica.of(spark, source)
    return _select_shipment_values(
        site.rows(replica["prep_headers"]), replica["shipments"], order_attributes()
    )


def shipment_plan_dates(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Return each prep's integration, planned packing, pickup and delivery dates."""
    replica = Replica.of(spark, source)
    return _select_shipment_values(
        site.rows(replica["prep_headers"]), replica["shipments"], plan_dates()
    )


def shipment_milestones(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Return each prep's packing, shipping, invoice, latest transmission and cancel message timestamps."""
    replica = Replica.of(spark, source)
    headers = with_transmission(
        site.rows(replica["prep_headers"]), replica["shipments"]
    )
    return _select_shipment_values(
        headers,
        replica["shipments"],
        milestones() | {"transmitted_at": col("transmitted_at")},
    )


def _select_shipment_values(
    headers: DataFrame, shipments: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    aliased_columns = (expr.alias(name) for name, expr in expressions.items())
    return with_shipments(headers, shipments).select(*PREP_NUMBER, *aliased_columns)


def _has_child() -> Column:
    return col("child_shipment_id").isNotNull()

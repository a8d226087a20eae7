"""The billing fact: billable quantity per packed prep and service, capped at the picked quantity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from dockmart.defaults import MONTH_WINDOW
from dockmart.domain import BLANK, ITEM_KEY, PREP_KEY
from dockmart.functions.choices import map_codes
from dockmart.functions.measures import cap_quantity
from dockmart.functions.periods import ChangeWindow
from dockmart.functions.times import (
    placeholder_as_null,
    latest_change,
    timestamp_ntz_literal,
)
from dockmart.operators.joins import (
    filter_row_or_parent_changed,
    lookup_join,
    semi_join,
)
from dockmart.plans.billing.families import (
    BILLING_PREP_KEY,
    rename_to_billing_prep_key,
    get_child_headers,
    formatted_prep_numbers,
    with_billing_prep,
)
from dockmart.plans.billing.services import (
    consolidate_order_lines,
    filter_released_lines,
    aggregate_service_quantities,
    with_cluster,
)
from dockmart.plans.entities import (
    filter_child_shipments,
    get_latest_child_shipments,
    is_cancelled,
    get_distinct_prep_keys,
    with_item_columns,
)
from dockmart.sources.replica import Replica, Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import publish_table
from dockmart.storage.workspace import Stage

VERSION = "1.0"

# Brand codes that are abbreviated on invoices. Unmapped codes pass through unchanged.
BRANDS = {"12": "GG", "13": "BV", "18": "BAL", "14": "YSL", "15": "AMQ"}

_GOODS_KEY = ["sku", "owner", "quality"]

BILLING_LAYOUT = Layout(
    (
        *columns("string", "depot", "activity"),
        Field("prep_year", "int"),
        Field("prep_no", "bigint"),
        *columns("string", "vas_code", "brand", "owner", "grade", "version"),
        *columns("bigint", "quantity_pre", "quantity_fix"),
        Field("activity_date", "date"),
        *columns(
            "string",
            "preparation_child",
            "preparation_mother",
            "order_ref",
            "vas_cluster",
        ),
        Field("updated_ts", "timestamp_ntz"),
    ),
    partition_by=("activity_date",),
)


def billable_preps(
    headers: DataFrame, all_headers: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return the billable ``headers``: known not to be cancelled, packed, and not sent for hallmarking."""
    packed_shipments = get_latest_child_shipments(shipments).filter(
        (col("packed_flag") == 1) & (col("hallmark_flag") != 1)
    )
    return (
        with_billing_prep(headers.filter(~is_cancelled()), all_headers)
        .select(*PREP_KEY, "billing_year", "billing_no", "order_ref")
        .join(
            packed_shipments.select(
                *PREP_KEY, "packed_ts", col("change_ts").alias("shipment_change")
            ),
            PREP_KEY,
        )
        .withColumn("activity_date", placeholder_as_null(col("packed_ts")).cast("date"))
    )


def aggregate_picks(preps: DataFrame, prep_lines: DataFrame) -> DataFrame:
    """Sum the picked quantity of each of ``preps`` by SKU, owner and quality (``grade`` in billing)."""
    picks = (
        prep_lines.filter(col("picked_qty") > 0)
        .groupBy(*PREP_KEY, *_GOODS_KEY)
        .agg(
            F.sum("picked_qty").alias("picked_qty"),
            F.max("change_ts").alias("pick_change"),
        )
    )
    billing_columns = {
        "owner": coalesce("owner", lit(BLANK)),
        "grade": coalesce("quality", lit(BLANK)),
    }
    return lookup_join(picks, preps, PREP_KEY, "inner").withColumns(billing_columns)


def get_billable_picks(replica: Replica) -> DataFrame:
    """Return the aggregated picks of all billable preps."""
    preps = billable_preps(
        replica["prep_headers"], replica["prep_headers"], replica["shipments"]
    )
    return aggregate_picks(preps, replica["prep_lines"])


def join_picks_to_services(picks: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Join each pick to the services ordered for its SKU in its billing prep's ``order_lines``.

    Both sides are aggregated before the join, so repeated lines cannot cause fan-out.
    """
    services = rename_to_billing_prep_key(aggregate_service_quantities(order_lines))
    pick_services = lookup_join(
        picks, services, [*BILLING_PREP_KEY, "order_ref", "sku"], "inner"
    )
    return pick_services.withColumn(
        "billable_qty", cap_quantity(col("launched_qty"), col("picked_qty"))
    )


def invoice_brand() -> Column:
    """Map an item's brand code to the ``brand`` shown on invoices."""
    return map_codes(col("brand_code"), BRANDS, otherwise=col("brand_code")).alias(
        "brand"
    )


def billing_quantity_aggregates() -> list[Column]:
    """Return sum expressions for the picked (``quantity_pre``) and billable (``quantity_fix``) quantities."""
    return [
        F.sum("picked_qty").alias("quantity_pre"),
        F.sum("billable_qty").alias("quantity_fix"),
    ]


def select_prefixed_quantities(
    df: DataFrame, key: Sequence[str], prefix: str
) -> DataFrame:
    """Select ``key`` and the billing quantities as ``<prefix>_pre`` and ``<prefix>_fix``, for reconciliation."""
    return df.select(
        *key,
        col("quantity_pre").alias(f"{prefix}_pre"),
        col("quantity_fix").alias(f"{prefix}_fix"),
    )


def billing_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build the billing fact rows: one per prep, service, brand, owner and grade."""
    replica = Replica.of(spark, source)
    return _build_billing_rows(
        get_billable_picks(replica),
        filter_released_lines(replica["order_lines"]),
        replica,
    )


def billing_rows_of(replica: Replica, preps: DataFrame, stage: Stage) -> DataFrame:
    """Build billing rows for ``preps`` only, which must be distinct and staged. All large inputs are prefiltered."""
    projected_headers = replica["prep_headers"].select(
        *PREP_KEY, "mother_year", "mother_no", "order_ref", "total_qty", "closed_flag"
    )
    headers = stage(semi_join(projected_headers, preps, PREP_KEY, unique=True))
    picked_lines = (
        replica["prep_lines"]
        .filter(col("picked_qty") > 0)
        .select(*PREP_KEY, *_GOODS_KEY, "picked_qty", "change_ts")
    )
    lines = stage(semi_join(picked_lines, preps, PREP_KEY, unique=True))
    filtered_replica = (
        replica.replacing(
            shipments=semi_join(replica["shipments"], preps, PREP_KEY, unique=True)
        )
        .narrowed(["order_lines"], to=headers, on=["order_ref"])
        .narrowed(["item_master"], to=lines, on=ITEM_KEY)
    )
    billable = billable_preps(
        headers,
        get_child_headers(headers, replica["prep_headers"]),
        filtered_replica["shipments"],
    )
    return _build_billing_rows(
        aggregate_picks(billable, lines),
        filter_released_lines(filtered_replica["order_lines"]),
        filtered_replica,
    )


def billing_rows_since(replica: Replica, since: datetime, stage: Stage) -> DataFrame:
    """Build billing rows for preps with a line, order line or shipment that changed at or after ``since``."""
    is_changed = col("change_ts") >= timestamp_ntz_literal(since)
    changed_orders = stage(
        replica["order_lines"].filter(is_changed).select("order_ref").distinct()
    )
    affected_headers = semi_join(
        replica["prep_headers"], changed_orders, ["order_ref"], unique=True
    )
    preps = get_distinct_prep_keys(
        replica["prep_lines"].filter(is_changed),
        filter_child_shipments(replica["shipments"]).filter(is_changed),
        affected_headers,
    )
    return billing_rows_of(replica, stage(preps), stage)


def vas_billing_fact(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Build the billing fact and publish it as the table at ``target``, partitioned by packing day."""
    return publish_table(
        billing_rows(spark, source), BILLING_LAYOUT, target, "billing-fact"
    )


def vas_billing_window(
    spark: SparkSession, source: Source, *, window: ChangeWindow = MONTH_WINDOW
) -> DataFrame:
    """Build billing rows using only the lines that changed within ``window``.

    A prep line is included if it or its shipment changed in the window, and an order position if its latest
    row did. Quantities can therefore be partial: the result shows the window's activity and must not be
    upserted over complete rows. Incremental loads recompute whole preps instead.
    """
    replica = Replica.of(spark, source)
    if not window.enabled:
        return billing_rows(spark, replica)
    headers = replica["prep_headers"]
    shipments = replica["shipments"]
    lines = filter_row_or_parent_changed(
        replica["prep_lines"], get_latest_child_shipments(shipments), PREP_KEY, window
    )
    positions = consolidate_order_lines(
        filter_released_lines(replica["order_lines"])
    ).filter(window.holds("change_ts"))
    picks = aggregate_picks(billable_preps(headers, headers, shipments), lines)
    return _build_billing_rows(picks, positions, replica).filter(
        window.holds("updated_ts")
    )


def _build_billing_rows(
    picks: DataFrame, order_lines: DataFrame, replica: Replica
) -> DataFrame:
    """Build the fact rows, joining the brand before the service fan-out and the cluster after aggregation."""
    prep_attributes = ["billing_year", "billing_no", "order_ref", "activity_date"]
    updated_ts = F.max(latest_change("pick_change", "last_change", "shipment_change"))
    split_prep_picks = picks.filter(col("billing_no").isNotNull())
    totals = (
        join_picks_to_services(
            with_item_columns(
                split_prep_picks, replica["item_master"], invoice_brand()
            ),
            order_lines,
        )
        .groupBy(*PREP_KEY, *prep_attributes, "vas_code", "brand", "owner", "grade")
        .agg(*billing_quantity_aggregates(), updated_ts.alias("updated_ts"))
    )
    derived_columns = {"version": lit(VERSION), **formatted_prep_numbers()}
    return (
        with_cluster(totals, replica["code_lists"])
        .withColumns(derived_columns)
        .select(BILLING_LAYOUT.names)
    )

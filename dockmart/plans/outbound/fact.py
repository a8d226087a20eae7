"""Outbound fact table: one row per prep, from order to truck departure."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit

from dockmart.defaults import MAIN_SITE, MONTH_WINDOW, OWN_YARD
from dockmart.domain import ITEM_KEY, PREP_KEY, SHIPPED, Site, Yard
from dockmart.functions.choices import null_as_false
from dockmart.functions.periods import ChangeWindow
from dockmart.functions.text import hash_key, concat_columns, format_document_number
from dockmart.functions.times import latest_change, timestamp_ntz_literal
from dockmart.operators.joins import semi_join
from dockmart.operators.reshape import union_by_name
from dockmart.plans.billing.families import get_child_headers
from dockmart.plans.entities import (
    filter_child_shipments,
    filter_mother_shipments,
    get_distinct_prep_keys,
)
from dockmart.plans.outbound.instructions import (
    flow_description,
    aggregate_services_per_prep,
    with_comment_text,
    with_services,
)
from dockmart.plans.outbound.lines import QUANTITY_COLUMNS, with_quantities
from dockmart.plans.outbound.shipments import (
    milestones,
    order_attributes,
    plan_dates,
    with_shipments,
    with_transmission,
)
from dockmart.plans.outbound.transport import (
    LOAD_KEY,
    TRUCK_TIME_COLUMNS,
    parse_shipping_requests,
    with_shipping_request,
    with_transport,
)
from dockmart.sources.replica import Replica, Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import publish_table
from dockmart.storage.workspace import Stage, materialize

# Columns hashed into the fact key, in order.
_FACT_KEY_COLUMNS = [
    "order_year",
    "order_no",
    "activity",
    "depot",
    "order_ref",
    "prep_year",
    "prep_no",
]

# Last change timestamps of a prep's header, lines, mother and child shipments, shipped stock and transmissions.
_CHANGE_TS_COLUMNS = [
    "change_ts",
    "last_change",
    "mother_change_ts",
    "child_change_ts",
    "shipped_change",
    "transmitted_at",
]

# Join keys from a header to its order, truck, carrier and load.
_LOOKUP_KEY_COLUMNS = ["order_ref", "principal", "appointment", "carrier", *LOAD_KEY]

# Line columns that the fact does not use: picking details and replication metadata.
_UNUSED_LINE_COLUMNS = [
    *(
        "pick_type",
        "workshop",
        "pick_support",
        "pick_done",
        "pick_void",
        "pick_cc",
        "pick_yy",
        "pick_mm",
        "pick_dd",
    ),
    *("landed_ts", "deleted_ts"),
]

# Column widths match the downstream reporting table that the outbound load feeds.
OUTBOUND_LAYOUT = Layout(
    (
        Field("prep_year", "int"),
        Field("prep_no", "bigint"),
        Field("fact_key", required=True),
        *columns("string", "preparation_number", "building"),
        Field("customer", width=10),
        Field("flow", width=10),
        *columns("string", "flow_description", "owner", "quality"),
        Field("category", width=20),
        Field("wave_code"),
        Field("packaging_flag", "int"),
        *columns("bigint", *QUANTITY_COLUMNS),
        Field("cancelled_flag"),
        Field("brand", width=3),
        Field("erp_order", width=10),
        Field("country", width=3),
        Field("channel", width=10),
        Field("route", width=6),
        Field("priority", "int", width=1),
        Field("hallmark_flag", "int"),
        Field("delivery_block", width=2),
        Field("urgent_flag", width=3),
        Field("external_id", width=20),
        Field("invoice_code", width=10),
        Field("erp_carrier", width=4),
        Field("customs_area", width=3),
        Field("integration_date", "date"),
        Field("integration_time"),
        Field("planned_packing_date", "date"),
        Field("planned_packing_time"),
        Field("latest_packing_date", "date"),
        Field("latest_packing_time"),
        Field("pickup_date", "date"),
        Field("recalculated_pickup", "timestamp_ntz"),
        Field("delivery_date", "date"),
        *columns(
            "timestamp_ntz",
            "packed_at",
            "shipped_at",
            "invoiced_at",
            "cancel_at",
            "transmitted_at",
        ),
        Field("load_code", width=10),
        Field("load_date", "date"),
        Field("carrier", width=4),
        Field("carrier_name", width=50),
        *columns("string", "appointment", "plate"),
        *columns("timestamp_ntz", *TRUCK_TIME_COLUMNS),
        *columns("string", "shipping_request", "vas_flag", "vas_code"),
        Field("vas_cluster", width=50),
        Field("comments", width=70),
        Field("is_deleted"),
        Field("updated_ts", "timestamp_ntz"),
    )
)

# Load-time overrides of the widths above. A width of 3 would reject every prep whose customs area is
# 'EXTRA'; plates and quantities are limited only when loaded into a table.
LOAD_WIDTHS = {"customs_area": 5, "plate": 20, **dict.fromkeys(QUANTITY_COLUMNS, 10)}


def outbound_rows(
    spark: SparkSession,
    source: Source,
    *,
    site: Site = MAIN_SITE,
    yard: Yard = OWN_YARD,
) -> DataFrame:
    """Build the outbound fact rows: one per header with at least one line for a known item.

    ``fact_key`` is null when the order key is incomplete.
    """
    replica = Replica.of(spark, source)
    headers = site.rows(replica["prep_headers"])
    shipments = replica["shipments"]
    preps = _enrich_headers(
        headers, parse_shipping_requests(site.rows(shipments)), shipments, replica, yard
    )
    return _build_fact_rows(
        preps, aggregate_services_per_prep(headers, replica, site), replica, site
    )


def outbound_rows_of(replica: Replica, preps: DataFrame, stage: Stage) -> DataFrame:
    """Build the outbound fact rows for ``preps``, which must be distinct and staged. All large inputs are prefiltered."""
    headers = stage(
        semi_join(MAIN_SITE.rows(replica["prep_headers"]), preps, PREP_KEY, unique=True)
    )
    filtered_replica = _filter_replica_to_headers(replica, headers, MAIN_SITE, stage)
    enriched = _enrich_headers(
        headers,
        *_get_requests_and_senders(headers, replica["shipments"], MAIN_SITE),
        filtered_replica,
        OWN_YARD,
    )
    return _build_fact_rows(
        enriched,
        aggregate_services_per_prep(headers, filtered_replica, MAIN_SITE),
        filtered_replica,
        MAIN_SITE,
    )


def outbound_rows_since(replica: Replica, since: datetime, stage: Stage) -> DataFrame:
    """Build the outbound fact rows for preps whose inputs changed at or after ``since``."""
    return outbound_rows_of(
        replica, stage(_get_preps_changed_since(replica, since, stage)), stage
    )


def outbound_fact(
    spark: SparkSession,
    source: Source,
    *,
    site: Site = MAIN_SITE,
    yard: Yard = OWN_YARD,
    target: str | None = None,
) -> DataFrame:
    """Build the outbound fact and publish it as the table at ``target``, without truncating values."""
    return publish_table(
        outbound_rows(spark, source, site=site, yard=yard),
        OUTBOUND_LAYOUT,
        target,
        "outbound-fact",
    )


def outbound_window(
    spark: SparkSession,
    source: Source,
    *,
    window: ChangeWindow = MONTH_WINDOW,
    site: Site = MAIN_SITE,
    yard: Yard = OWN_YARD,
) -> DataFrame:
    """Build the outbound fact rows from the records that changed within ``window``.

    Headers, lines, stock units, transmissions and shipping requests are each filtered to the window, so
    quantities can be partial. Order attributes, services and trucks are included regardless of change time.
    """
    replica = Replica.of(spark, source)
    in_window = window.holds("change_ts")
    if not window.enabled:
        return outbound_rows(spark, replica, site=site, yard=yard)
    stage = partial(materialize, purpose="outbound-window")
    headers = stage(site.rows(replica["prep_headers"]).filter(in_window))
    filtered_replica = _filter_replica_to_headers(replica, headers, site, stage)
    window_replica = filtered_replica.replacing(
        **{
            table: filtered_replica[table].filter(in_window)
            for table in ("prep_lines", "stock_units")
        }
    )
    preps = _enrich_headers(
        headers,
        *_get_requests_and_senders(
            headers, replica["shipments"].filter(in_window), site
        ),
        filtered_replica,
        yard,
    )
    return _build_fact_rows(
        preps,
        aggregate_services_per_prep(headers, filtered_replica, site),
        window_replica,
        site,
    )


def _get_preps_changed_since(
    replica: Replica, since: datetime, stage: Stage
) -> DataFrame:
    """Return the keys of main-site preps for which any of ``_CHANGE_TS_COLUMNS`` may be at or after ``since``."""
    since_ts = timestamp_ntz_literal(since)
    is_changed = col("change_ts") >= since_ts
    headers, lines = (
        MAIN_SITE.rows(replica[table]) for table in ("prep_headers", "prep_lines")
    )
    shipments = replica["shipments"].filter(
        is_changed | (array_max("transmissions.sent_ts") >= since_ts)
    )
    shipped_units = replica["stock_units"].filter(
        is_changed & (col("stock_type") == SHIPPED)
    )
    changed_keys = stage(
        union_by_name(
            [shipments.select("order_ref"), shipped_units.select("line_no")]
        ).distinct()
    )
    return get_distinct_prep_keys(
        headers.filter(is_changed),
        lines.filter(is_changed),
        filter_child_shipments(MAIN_SITE.rows(shipments)),
        semi_join(
            headers.filter(~null_as_false(is_changed)),
            changed_keys,
            ["order_ref"],
            unique=True,
        ),
        semi_join(
            lines.filter(~null_as_false(is_changed)),
            changed_keys,
            ["line_no"],
            unique=True,
        ),
    )


def _filter_replica_to_headers(
    replica: Replica, headers: DataFrame, site: Site, stage: Stage
) -> Replica:
    """Filter the replica to the inputs for ``headers``, except messages. Its ``prep_headers`` become their children."""
    lines = stage(
        semi_join(
            site.rows(replica["prep_lines"]).drop(*_UNUSED_LINE_COLUMNS),
            headers,
            PREP_KEY,
            unique=True,
        )
    )
    child_shipments = semi_join(
        filter_child_shipments(replica["shipments"]), headers, PREP_KEY, unique=True
    )
    mother_shipments = semi_join(
        filter_mother_shipments(replica["shipments"]), headers, ["order_ref"]
    )
    child_headers = get_child_headers(headers, replica["prep_headers"])
    units = semi_join(replica["stock_units"], lines, ["line_no"], unique=True)
    return (
        replica.replacing(
            prep_headers=child_headers, prep_lines=lines, stock_units=units
        )
        .replacing(shipments=child_shipments.union(mother_shipments))
        .narrowed(["order_lines"], to=headers, on=["order_ref"])
        .narrowed(["yard_history"], to=headers, on=["appointment"])
        .narrowed(["item_master"], to=lines, on=ITEM_KEY)
    )


def _get_requests_and_senders(
    headers: DataFrame, shipments: DataFrame, site: Site
) -> tuple[DataFrame, DataFrame]:
    """Return the shipping requests for the loads of ``headers``, and the shipments that may hold their transmissions."""
    requests = semi_join(
        parse_shipping_requests(site.rows(shipments)), headers, LOAD_KEY
    )
    return requests, semi_join(shipments, headers, ["order_ref"])


def _enrich_headers(
    headers: DataFrame,
    requests: DataFrame,
    senders: DataFrame,
    replica: Replica,
    yard: Yard,
) -> DataFrame:
    """Join all lookups to ``headers``. Any shipment in ``senders`` may hold a prep's transmissions.

    Each lookup on a different join key causes a shuffle, so the lookups run on the key columns only. The other
    columns are joined back on the prep key, whose partitioning later steps reuse; full-width rows are never shuffled.
    """
    lookups = with_transmission(
        with_shipping_request(
            headers.select(*PREP_KEY, *_LOOKUP_KEY_COLUMNS), requests
        ),
        senders,
    )
    lookups = with_shipments(
        with_transport(lookups, replica, yard), replica["shipments"]
    )
    return lookups.join(with_comment_text(headers.drop(*_LOOKUP_KEY_COLUMNS)), PREP_KEY)


def _build_fact_rows(
    preps: DataFrame, services: DataFrame, replica: Replica, site: Site
) -> DataFrame:
    """Join quantities and services to ``preps`` and derive the fact's columns."""
    preps = with_services(
        with_quantities(preps, replica, site, need_lines=True), services
    )
    derived_cols = {
        "fact_key": hash_key(site.building, concat_columns(_FACT_KEY_COLUMNS)),
        "preparation_number": format_document_number("prep_year", "prep_no"),
        "building": lit(site.building),
        "flow_description": flow_description(),
        **order_attributes(),
        **plan_dates(),
        **milestones(),
        "is_deleted": lit("0"),
        "updated_ts": latest_change(*_CHANGE_TS_COLUMNS),
    }
    return preps.withColumns(derived_cols).select(OUTBOUND_LAYOUT.names)

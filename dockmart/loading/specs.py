"""Load specs for the mart's fact tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import asc, asc_nulls_last, desc

from dockmart.domain import PREP_KEY, PREP_NUMBER
from dockmart.loading.incremental import LoadSpec, NullKeyPolicy
from dockmart.loading.selection import BILLING_SELECTION_SPEC, OUTBOUND_SELECTION_SPEC
from dockmart.plans.billing.fact import BILLING_LAYOUT, billing_rows, billing_rows_since
from dockmart.plans.inbound.fact import INBOUND_LAYOUT, inbound_rows, inbound_rows_since
from dockmart.plans.inbound.received import POSITION_KEY
from dockmart.plans.items.fact import ITEM_LAYOUT, item_rows, item_rows_since
from dockmart.plans.outbound.fact import (
    LOAD_WIDTHS,
    OUTBOUND_LAYOUT,
    outbound_rows,
    outbound_rows_of,
    outbound_rows_since,
)
from dockmart.plans.outbound.sink import FULL_REPORTING_LAYOUT, prepare_report_load
from dockmart.plans.stock.fact import STOCK_LAYOUT, stock_rows, stock_rows_since
from dockmart.plans.stock.places import STOCK_POSITION_KEY
from dockmart.storage.layout import Field, Layout

# Schema of the second billing fact, which feeds a downstream system with tight column width limits.
NARROW_BILLING_LAYOUT = Layout(
    (
        Field("depot", width=3, required=True),
        Field("activity", width=3, required=True),
        Field("prep_year", "int", width=2, required=True),
        Field("prep_no", "bigint", width=9, required=True),
        Field("vas_code", width=7, required=True),
        Field("brand", width=3),
        Field("owner", width=3),
        Field("grade", width=3),
        Field("version", width=3),
        Field("quantity_pre", "bigint", width=10),
        Field("quantity_fix", "bigint", width=10),
        Field("activity_date", "date"),
        Field("preparation_child", width=20),
        Field("preparation_mother", width=20),
        Field("order_ref", width=10),
        Field("vas_cluster", width=50),
        Field("updated_ts", "timestamp_ntz"),
    )
)


def _brand_owner_grade_order() -> list[Column]:
    return [asc_nulls_last("brand"), asc("owner"), asc("grade")]


BILLING_LOAD = LoadSpec(
    name="vas_billing_load",
    rows=billing_rows,
    layout=BILLING_LAYOUT,
    key=[*PREP_KEY, "vas_code", "activity_date"],
    null_keys=NullKeyPolicy.INSERT_BEST,
    feeds=["prep_lines", "order_lines", "shipments"],
    tie_break=_brand_owner_grade_order,
    rows_since=billing_rows_since,
    selectable=BILLING_SELECTION_SPEC,
)

BILLING_LOAD_BY_CODE = LoadSpec(
    name="vas_billing_load_by_code",
    rows=billing_rows,
    layout=NARROW_BILLING_LAYOUT,
    key=[*PREP_KEY, "vas_code"],
    null_keys=NullKeyPolicy.MATCH,
    feeds=BILLING_LOAD.feeds,
    tie_break=_brand_owner_grade_order,
    rows_since=billing_rows_since,
    selectable=BILLING_SELECTION_SPEC,
)

OUTBOUND_LOAD = LoadSpec(
    name="outbound_load",
    rows=outbound_rows,
    layout=OUTBOUND_LAYOUT.widened(**LOAD_WIDTHS),
    key=["fact_key"],
    null_keys=NullKeyPolicy.MATCH,
    feeds=["prep_headers", "prep_lines", "shipments", "stock_units"],
    tie_break=lambda: [asc(name) for name in PREP_NUMBER],
    rows_since=outbound_rows_since,
    selectable=OUTBOUND_SELECTION_SPEC,
)

OUTBOUND_REPORT_LOAD = replace(
    OUTBOUND_LOAD,
    name="outbound_report_load",
    rows=lambda *args: prepare_report_load(outbound_rows(*args)),
    layout=FULL_REPORTING_LAYOUT.widened(**LOAD_WIDTHS),
    key=["pk_fact_outbound"],
    rows_since=lambda *args: prepare_report_load(outbound_rows_since(*args)),
    selectable=replace(
        OUTBOUND_SELECTION_SPEC,
        rows_of=lambda *args: prepare_report_load(outbound_rows_of(*args)),
    ),
)

INBOUND_LOAD = LoadSpec(
    name="inbound_load",
    rows=inbound_rows,
    layout=INBOUND_LAYOUT,
    key=POSITION_KEY,
    null_keys=NullKeyPolicy.MATCH,
    feeds=["expected_inbound", "receipts", "stock_movements"],
    rows_since=inbound_rows_since,
)

STOCK_LOAD = LoadSpec(
    name="stock_load",
    rows=stock_rows,
    layout=STOCK_LAYOUT,
    key=STOCK_POSITION_KEY,
    null_keys=NullKeyPolicy.INSERT_ALL,
    feeds=["stock_units"],
    tie_break=lambda: [desc("stock_id")],
    rows_since=stock_rows_since,
)

ITEM_LOAD = LoadSpec(
    name="item_master_load",
    rows=item_rows,
    layout=ITEM_LAYOUT.led_by("fact_key"),
    key=["fact_key"],
    null_keys=NullKeyPolicy.MATCH,
    feeds=["item_master", "item_barcodes"],
    tie_break=lambda: [asc("activity")],
    rows_since=item_rows_since,
)

_ALL_LOADS = (
    BILLING_LOAD,
    BILLING_LOAD_BY_CODE,
    OUTBOUND_LOAD,
    OUTBOUND_REPORT_LOAD,
    INBOUND_LOAD,
    STOCK_LOAD,
    ITEM_LOAD,
)
LOADS = {spec.name: spec for spec in _ALL_LOADS}

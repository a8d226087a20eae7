"""The legacy billing view, kept for consumers that still invoice from it, and its reconciliation with the fact."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, instr, lit, replace, substr

from dockmart.defaults import LEGACY_BILLING_WATERMARK
from dockmart.functions.text import empty_as_null
from dockmart.functions.times import timestamp_ntz_literal
from dockmart.operators.joins import lookup_join
from dockmart.operators.ranking import first_per_key
from dockmart.operators.reshape import reconcile_totals
from dockmart.plans.billing.fact import (
    VERSION,
    billable_preps,
    billing_quantity_aggregates,
    billing_rows,
    invoice_brand,
    aggregate_picks,
    select_prefixed_quantities,
    join_picks_to_services,
)
from dockmart.plans.billing.families import formatted_prep_numbers
from dockmart.plans.billing.services import filter_released_lines, with_cluster
from dockmart.sources.replica import Replica, Source
from dockmart.storage.control import ControlTable, LoadState
from dockmart.storage.workspace import new_working_path

# The view's load name in the control table, and the lookback subtracted from its watermark.
LEGACY_LOAD = "vas_billing_legacy"
LOOKBACK = timedelta(days=1)

LEGACY_GRAIN = [
    "activity_date",
    "preparation_child",
    "preparation_mother",
    "order_ref",
    "vas_cluster",
    "brand",
    "owner",
    "grade",
]


def vas_billing_legacy(
    spark: SparkSession, source: Source, *, mart: str | None = None
) -> DataFrame:
    """Build the legacy billing view per service cluster, for preps packed since one day before its watermark.

    Unlike the fact, it excludes soft-deleted rows, treats empty strings as null and joins items on SKU alone.
    The watermark is read from the control table of ``mart``; if omitted, a new mart is seeded with the default.
    """
    return _build_legacy_rows(
        Replica.of(spark, source), _get_lookback_start(spark, mart)
    )


def vas_billing_migration_diff(
    spark: SparkSession, source: Source, *, mart: str | None = None
) -> DataFrame:
    """Return all differences between the legacy billing view and the fact, for migration sign-off."""
    replica = Replica.of(spark, source)
    since = _get_lookback_start(spark, mart)
    fact_rows = billing_rows(spark, replica).filter(
        col("activity_date") >= since.date()
    )
    legacy_quantities = select_prefixed_quantities(
        _build_legacy_rows(replica, since), LEGACY_GRAIN, "old"
    )
    fact_quantities = select_prefixed_quantities(fact_rows, LEGACY_GRAIN, "new")
    return reconcile_totals(
        legacy_quantities,
        fact_quantities,
        LEGACY_GRAIN,
        left_only="OLD_ONLY",
        right_only="NEW_ONLY",
        unequal="QUANTITY",
    )


def _get_lookback_start(spark: SparkSession, mart: str | None) -> datetime:
    control = ControlTable(spark, mart or new_working_path(spark, "mart"))
    if mart is None:
        control.record(LEGACY_LOAD, LoadState(mark=LEGACY_BILLING_WATERMARK))
    return control.state(LEGACY_LOAD).mark - LOOKBACK


def _build_legacy_rows(replica: Replica, since: datetime) -> DataFrame:
    active_replica = replica.without_deleted()
    # Split relationships ignore soft deletes, so a deleted child still makes its mother a billing prep.
    preps = billable_preps(
        active_replica["prep_headers"],
        replica["prep_headers"],
        active_replica["shipments"],
    )
    lines = active_replica["prep_lines"].withColumns(
        {name: empty_as_null(col(name)) for name in ("owner", "quality")}
    )
    order_lines = filter_released_lines(active_replica["order_lines"]).filter(
        col("launch_status") != ""
    )
    picks = aggregate_picks(
        preps.filter(col("packed_ts") >= timestamp_ntz_literal(since)), lines
    )

    brands = first_per_key(
        active_replica["item_master"], ["sku"], [asc("activity")]
    ).select("sku", invoice_brand())
    return (
        with_cluster(
            join_picks_to_services(lookup_join(picks, brands, ["sku"]), order_lines),
            replica["code_lists"],
            _parse_legacy_cluster,
        )
        .withColumns(formatted_prep_numbers())
        .groupBy(*LEGACY_GRAIN)
        .agg(lit(VERSION).alias("version"), *billing_quantity_aggregates())
    )


def _parse_legacy_cluster(label: Column) -> Column:
    """Parse the cluster from the text after the first '#', or from the whole label if it has none."""
    return empty_as_null(replace(substr(label, instr(label, "#") + 1), lit(")")))

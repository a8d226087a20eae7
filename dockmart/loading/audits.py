"""Audits for merge key integrity and for drift between loaded fact tables and their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockmart.loading.incremental import IncrementalLoad
from dockmart.loading.replays import vas_billing_load
from dockmart.loading.specs import (
    BILLING_LOAD,
    BILLING_LOAD_BY_CODE,
    INBOUND_LOAD,
    ITEM_LOAD,
    OUTBOUND_LOAD,
    STOCK_LOAD,
)
from dockmart.operators.quality import key_profile
from dockmart.operators.reshape import reconcile_totals, union_with_labels
from dockmart.plans.billing.fact import select_prefixed_quantities
from dockmart.sources.replica import Replica, Source


def fact_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each fact table's key for nulls, duplicates and rows that a merge would have to reject.

    The inbound fact is checked on its hashed key, which excludes the shipping notice. That is why its
    load merges on the position instead.
    """
    replica = Replica.of(spark, source)
    billing_df = BILLING_LOAD.rows(spark, replica)
    profiles = {
        "billing_day": key_profile(billing_df, BILLING_LOAD.key),
        "billing_code": key_profile(billing_df, BILLING_LOAD_BY_CODE.key),
        "stock": key_profile(STOCK_LOAD.rows(spark, replica), STOCK_LOAD.key),
        "inbound": key_profile(INBOUND_LOAD.rows(spark, replica), ["fact_key"]),
        "outbound": key_profile(OUTBOUND_LOAD.rows(spark, replica), OUTBOUND_LOAD.key),
        "item": key_profile(ITEM_LOAD.rows(spark, replica), ITEM_LOAD.key),
    }
    return union_with_labels(profiles, "key_name")


def billing_load_drift(
    spark: SparkSession, source: Source, *, mart: str | None = None
) -> DataFrame:
    """Reconcile the incremental billing load against a full rebuild, returning missing, extra and stale rows.

    Checks the billing fact stored in ``mart``. If no mart is given, the load is first replayed into a new one.
    """
    loaded_df = (
        IncrementalLoad(spark, BILLING_LOAD, mart).fact.read()
        if mart
        else vas_billing_load(spark, source)
    )
    key = BILLING_LOAD.key
    quantity_dfs = select_prefixed_quantities(
        loaded_df, key, "loaded"
    ), select_prefixed_quantities(BILLING_LOAD.rows(spark, source), key, "rebuilt")
    return reconcile_totals(
        *quantity_dfs,
        key,
        left_only="LEFT_OVER",
        right_only="MISSING",
        unequal="QUANTITY",
    )

"""Incremental sync of the billing fact that produces the same result as a full rebuild.

A load based on change time drifts in two ways: it misses late-arriving rows outside its lookback interval, and it
keeps rows that are no longer billable. This sync uses landing time, so late arrivals are never missed, and replaces
all rows of each affected prep. A source row that lands again affects every prep it has ever belonged to; that
history is stored in a mapping table alongside the fact.

Three changes cannot be tracked by landing time and require a full rebuild: a change to the service dictionary, a
hard delete from the replica, and an order line whose prep and order both change, because order lines have no key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from dockmart.defaults import REPLAY_CUTOFFS, SAFETY_HOURS
from dockmart.domain import ITEM_KEY, PREP_KEY
from dockmart.functions.times import latest_change, timestamp_ntz_literal
from dockmart.loading.incremental import lookback_interval
from dockmart.operators.joins import semi_join
from dockmart.operators.merge import MergeRule
from dockmart.operators.reshape import union_by_name, union_with_labels
from dockmart.plans.billing.fact import BILLING_LAYOUT, billing_rows, billing_rows_of
from dockmart.plans.billing.families import get_child_headers, mother_prep_key
from dockmart.plans.entities import get_distinct_prep_keys
from dockmart.sources.replica import Replica, Source
from dockmart.storage.control import ControlTable, LoadState
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import Table
from dockmart.storage.workspace import Stage, new_working_path, staging

SYNC_LOAD = "vas_billing_sync"
SYNC_FEEDS = ["prep_headers", "prep_lines", "order_lines", "shipments", "item_master"]

# Maps each line or shipment to every prep it has belonged to, and each header to every mother prep it has had.
_SOURCE_ROW_KEY = ["feed", "source_row"]
_OWNERS_LAYOUT = Layout(
    (
        Field("feed"),
        Field("source_row", "bigint"),
        *columns("string", "depot", "activity"),
        Field("prep_year", "int"),
        Field("prep_no", "bigint"),
    )
)


def sync_billing(
    spark: SparkSession, source: Source, mart: str, safety_hours: int = SAFETY_HOURS
) -> Table:
    """Rebuild the preps affected by rows that landed since the last run, and return the fact table.

    The lookback only needs to cover rows that become visible out of landing order. An interrupted run is safe
    to retry: the new watermark is computed before any other read and saved last, row-to-prep mappings are
    written before the fact depends on them, and the rebuild is idempotent.
    """
    replica = Replica.of(spark, source)
    control = ControlTable(spark, mart)
    fact = Table(spark, f"{mart}/{SYNC_LOAD}/fact", BILLING_LAYOUT)
    mapping_table = Table(spark, f"{mart}/{SYNC_LOAD}/owners", _OWNERS_LAYOUT)
    previous_state = control.state(SYNC_LOAD)
    watermark = _latest_landing_time(replica, previous_state.mark)
    if previous_state.last_run == 0:
        mapping_table.replace(_map_rows_to_preps(replica, lit(True)).dropna())
        fact.replace(billing_rows(spark, replica))
    else:
        landing_filter = col("landed_ts") >= timestamp_ntz_literal(
            previous_state.mark - lookback_interval(safety_hours)
        )
        with staging(spark) as stage:
            new_mappings_df = stage(_map_rows_to_preps(replica, landing_filter))
            mapping_table.upsert(
                new_mappings_df.dropna(), MergeRule(_OWNERS_LAYOUT.names)
            )
            affected_dfs = [
                semi_join(mapping_table.read(), new_mappings_df, _SOURCE_ROW_KEY),
                *_find_dependent_preps(replica, landing_filter, stage),
            ]
            prep_keys_df = stage(get_distinct_prep_keys(*affected_dfs))
            fact.replace_keys(
                prep_keys_df, billing_rows_of(replica, prep_keys_df, stage)
            )
    control.record(SYNC_LOAD, LoadState(watermark, previous_state.last_run + 1))
    return fact


def vas_billing_sync(
    spark: SparkSession,
    source: Source,
    *,
    mart: str | None = None,
    safety_hours: int = SAFETY_HOURS,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Load the billing fact by landing time, so that it has no missing, orphaned or stale rows."""
    replica = Replica.of(spark, source)
    mart = mart or new_working_path(spark, "mart")
    for cutoff in cutoffs:
        sync_billing(
            spark, replica.landed_before(cutoff, SYNC_FEEDS), mart, safety_hours
        )
    return sync_billing(spark, replica, mart, safety_hours).read()


def _latest_landing_time(replica: Replica, watermark: datetime) -> datetime:
    landing_times_df = union_by_name(
        replica[table].select("landed_ts") for table in SYNC_FEEDS
    )
    after_watermark_df = landing_times_df.filter(
        col("landed_ts") > timestamp_ntz_literal(watermark)
    )
    return after_watermark_df.agg(
        latest_change(F.max("landed_ts"), floor=watermark)
    ).first()[0]


def _map_rows_to_preps(replica: Replica, landing_filter: Column) -> DataFrame:
    """Map each row matching ``landing_filter`` to the prep whose billing currently depends on it, or null if none.

    A mother prep is billable only while it has a child. Headers are identified by a hash of their prep key; a
    collision would only rebuild one extra prep.
    """
    headers_df, lines_df, shipments_df = (
        replica[table].filter(landing_filter)
        for table in ("prep_headers", "prep_lines", "shipments")
    )
    mappings_by_feed = {
        "prep_headers": headers_df.select(
            xxhash64(*PREP_KEY).alias("source_row"), *mother_prep_key()
        ),
        "prep_lines": lines_df.select(col("line_no").alias("source_row"), *PREP_KEY),
        "shipments": shipments_df.select(
            col("shipment_id").alias("source_row"), *PREP_KEY
        ),
    }
    return union_with_labels(mappings_by_feed, "feed")


def _find_dependent_preps(
    replica: Replica, landing_filter: Column, stage: Stage
) -> list[DataFrame]:
    """Find the preps that depend, or used to depend, on a header, item or order line matching ``landing_filter``.

    Order lines are matched on both order reference and prep key, in case either one has changed.
    """
    headers_df = replica["prep_headers"]
    orders_df = stage(
        replica["order_lines"]
        .filter(landing_filter)
        .select(*PREP_KEY, "order_ref")
        .distinct()
    )
    items_df = stage(replica["item_master"].filter(landing_filter).select(*ITEM_KEY))
    order_prep_dfs = [
        orders_df,
        get_child_headers(orders_df, headers_df),
        semi_join(headers_df, orders_df, ["order_ref"]),
    ]
    return [
        headers_df.filter(landing_filter),
        semi_join(replica["prep_lines"], items_df, ITEM_KEY),
        *order_prep_dfs,
    ]

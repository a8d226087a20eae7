"""Partial table updates: date range backfills, column-level upserts and soft deletes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, when

from dockmart.defaults import BACKFILL_DAYS, REPLAY_CUTOFFS
from dockmart.domain import PREP_KEY
from dockmart.functions.choices import as_flag, classify
from dockmart.functions.measures import value_if, sum_if
from dockmart.functions.periods import DayRange
from dockmart.functions.times import timestamp_ntz_literal
from dockmart.loading.specs import BILLING_LOAD
from dockmart.operators.joins import semi_join
from dockmart.operators.merge import MergeRule
from dockmart.plans.billing.fact import BILLING_LAYOUT, billing_rows, billing_rows_of
from dockmart.plans.entities import (
    filter_child_shipments,
    get_latest_child_shipments,
    get_distinct_prep_keys,
)
from dockmart.sources.replica import Replica, Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import Table
from dockmart.storage.workspace import new_working_path, staged, staging

_PREP_FIELDS = (
    *columns("string", "depot", "activity"),
    Field("prep_year", "int"),
    Field("prep_no", "bigint"),
)

BACKFILL_LAYOUT = BILLING_LAYOUT.plus(Field("backfilled", "boolean"))

# A later shipment updates a prep's status but not its routing.
_ROUTING_COLUMNS = ["order_ref", "country", "route"]
STATUS_LAYOUT = Layout(
    (
        *_PREP_FIELDS,
        Field("shipment_id", "bigint"),
        *columns("int", "packed_flag", "shipped_flag"),
        *columns("string", "invoice_code", "delivery_block"),
        Field("change_ts", "timestamp_ntz"),
        *columns("string", *_ROUTING_COLUMNS),
        *columns("int", "first_batch", "last_batch"),
    )
)

_PREP_SKU_KEY = [*PREP_KEY, "sku"]
TOTALS_LAYOUT = Layout(
    (
        *_PREP_FIELDS,
        Field("sku"),
        *columns("bigint", "lines", "ordered_qty", "picked_qty"),
        Field("is_deleted"),
        Field("deleted_at", "timestamp_ntz"),
    )
)


def rebuild_billing_days(
    spark: SparkSession, source: Source, *, target: str, days: DayRange
) -> DataFrame:
    """Rebuild ``days`` of the billing fact stored at ``target``, leaving the files for other days untouched.

    Only preps packed on those days are recomputed. Sets the ``backfilled`` column if the table has one.
    """
    replica = Replica.of(spark, source)
    fact = Table.open(spark, target)
    shipments = filter_child_shipments(replica["shipments"]).withColumn(
        "packed_on", F.col("packed_ts").cast("date")
    )
    with staging(spark) as stage:
        prep_keys = stage(
            get_distinct_prep_keys(shipments.filter(days.holds("packed_on")))
        )
        rebuilt_df = billing_rows_of(replica, prep_keys, stage).withColumn(
            "backfilled", lit(True)
        )
        fact.replace_where(days.holds("activity_date"), rebuilt_df)
    return fact.read()


def billing_fact_backfill(
    spark: SparkSession,
    source: Source,
    *,
    days: DayRange = BACKFILL_DAYS,
    cutoff: datetime = REPLAY_CUTOFFS[-1],
    target: str | None = None,
) -> DataFrame:
    """Write the billing fact as of ``cutoff``, then backfill ``days`` from all landed data."""
    replica = Replica.of(spark, source)
    fact = Table(
        spark, target or new_working_path(spark, "billing-fact"), BACKFILL_LAYOUT
    )
    snapshot_df = billing_rows(spark, replica.landed_before(cutoff, BILLING_LOAD.feeds))
    fact.replace(snapshot_df.withColumn("backfilled", lit(False)))
    return rebuild_billing_days(spark, replica, target=fact.path, days=days)


def upsert_shipment_status(
    status_table: Table, shipments: DataFrame, batch: int
) -> None:
    """Upsert each prep's latest shipment into the status table. Incoming nulls overwrite existing values."""
    latest_df = get_latest_child_shipments(shipments).withColumns(
        {"first_batch": lit(batch), "last_batch": lit(batch)}
    )
    status_table.upsert(
        latest_df,
        MergeRule(PREP_KEY, keep=[*_ROUTING_COLUMNS, "first_batch"], nulls_match=True),
    )


def shipment_status_upsert(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: datetime = REPLAY_CUTOFFS[-1],
    target: str | None = None,
) -> DataFrame:
    """Write each prep's shipment status as of ``cutoff``, upsert later changes, and report each merge action."""
    shipments = Replica.of(spark, source)["shipments"]
    status_table = Table(
        spark, target or new_working_path(spark, "shipment-status"), STATUS_LAYOUT
    )
    before_cutoff = F.col("landed_ts") < timestamp_ntz_literal(cutoff)
    upsert_shipment_status(status_table, shipments.filter(before_cutoff), batch=1)
    upsert_shipment_status(status_table, shipments.filter(~before_cutoff), batch=2)
    action = classify(
        {"INSERTED": F.col("first_batch") == 2, "UPDATED": F.col("last_batch") == 2},
        otherwise="KEPT",
    )
    return (
        status_table.read()
        .withColumn("action", action)
        .drop("first_batch", "last_batch")
    )


def prep_totals(lines: DataFrame, *, heed_deletions: bool = True) -> DataFrame:
    """Aggregate line counts and quantities per prep and SKU, excluding deleted lines by default.

    If all of a group's lines are deleted, it keeps their totals and is soft-deleted so reports can show the removal.
    """
    is_active = F.col("deleted_ts").isNull() if heed_deletions else lit(True)
    all_deleted = count_if(is_active) == 0
    measures = {
        "lines": lit(1),
        "ordered_qty": F.col("ordered_qty"),
        "picked_qty": F.col("picked_qty"),
    }
    return lines.groupBy(*_PREP_SKU_KEY).agg(
        *(
            when(all_deleted, sum_if(col)).otherwise(sum_if(col, is_active)).alias(name)
            for name, col in measures.items()
        ),
        as_flag(all_deleted).alias("is_deleted"),
        F.max(value_if("deleted_ts", ~is_active)).alias("deleted_at"),
    )


def apply_deletions(totals_table: Table, lines: DataFrame) -> None:
    """Recompute the stored totals affected by deleted lines. Unlike subtracting, recomputing is idempotent."""
    deleted_lines = lines.filter(F.col("deleted_ts").isNotNull())
    with staged(
        prep_totals(semi_join(lines, deleted_lines, _PREP_SKU_KEY, nulls_match=True))
    ) as updates_df:
        totals_table.upsert(updates_df, MergeRule(_PREP_SKU_KEY, nulls_match=True))


def prep_totals_soft_delete(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Write totals per prep and SKU ignoring deletions, then apply the deletions as soft deletes."""
    lines = Replica.of(spark, source)["prep_lines"]
    totals_table = Table(
        spark, target or new_working_path(spark, "prep-totals"), TOTALS_LAYOUT
    )
    totals_table.replace(prep_totals(lines, heed_deletions=False))
    apply_deletions(totals_table, lines)
    return totals_table.read()

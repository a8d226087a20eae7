"""Incrementally refresh the billing fact from shipment changes, with the same result as a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dockmart.domain import PREP_KEY
from dockmart.operators.merge import MergeRule
from dockmart.plans.billing.fact import BILLING_LAYOUT, billing_rows_of
from dockmart.plans.entities import (
    filter_child_shipments,
    get_latest_child_shipments,
    get_distinct_prep_keys,
)
from dockmart.sources.replica import Replica, Source
from dockmart.storage.layout import Layout
from dockmart.storage.table import Table
from dockmart.storage.workspace import staging
from dockmart.streaming.job import StreamInputs, StreamJob

# The shipment columns that billing requires for each prep.
_SHIPMENT_COLUMNS = [
    *PREP_KEY,
    "shipment_id",
    "packed_flag",
    "hallmark_flag",
    "packed_ts",
    "change_ts",
]


def refresh_billing_batch(fact: Table, replica: Replica, shipments: DataFrame) -> None:
    """Replace the billing rows of the preps affected by a micro-batch of ``shipments``.

    Rows are rebuilt from an auxiliary table holding the latest shipment per prep, rather than from the batch
    itself. This makes retries idempotent and ignores stale shipments that arrive late.
    """
    latest_df = get_latest_child_shipments(shipments).select(*_SHIPMENT_COLUMNS)
    shipments_table = Table(fact.spark, f"{fact.path}/shipments", Layout.of(latest_df))
    shipments_table.upsert(latest_df, MergeRule(PREP_KEY, newer_by=["shipment_id"]))
    with staging(fact.spark) as stage:
        prep_keys = stage(get_distinct_prep_keys(filter_child_shipments(shipments)))
        fact.replace_keys(
            prep_keys,
            billing_rows_of(
                replica.replacing(shipments=shipments_table.read()), prep_keys, stage
            ),
        )


def _build_writers(inputs: StreamInputs, fact: Table) -> dict[str, DataStreamWriter]:
    """Build the billing writer. Each batch reloads the static tables, as new shipments mostly refer to new preps."""
    shipments = inputs.streams["shipments"]
    return {
        "billing": shipments.writeStream.foreachBatch(
            lambda batch_df, _: refresh_billing_batch(fact, inputs.static(), batch_df)
        )
    }


BILLING_STREAM = StreamJob(
    "billing_refresh", ["shipments"], BILLING_LAYOUT, _build_writers
)


def stream_billing_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Stream shipments into the billing fact, rebuilding only the preps affected by each batch."""
    return BILLING_STREAM.replay(spark, source)

"""Reconcile expected and received goods from the expected inbound and stock movement streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dockmart.defaults import MAIN_SITE
from dockmart.functions.choices import classify, all_not_null
from dockmart.functions.measures import null_as_zero
from dockmart.operators.reshape import union_by_name
from dockmart.plans.inbound.fact import GOODS_KEY
from dockmart.plans.inbound.received import filter_receiving_movements
from dockmart.sources.replica import Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import Table
from dockmart.streaming.job import StreamInputs, StreamJob, build_upsert_writer

MATCHES_LAYOUT = Layout(
    (
        *columns("string", *GOODS_KEY),
        *columns("bigint", "forecast_qty", "actual_qty"),
        Field("status"),
    )
)


def _build_writers(inputs: StreamInputs, matches: Table) -> dict[str, DataStreamWriter]:
    """Build a writer that unions and aggregates both streams. A stream-stream join would keep every row in state."""
    has_goods_key = all_not_null(GOODS_KEY)
    expected_df = MAIN_SITE.rows(inputs.streams["expected_inbound"]).filter(
        has_goods_key
    )
    received_df = filter_receiving_movements(
        inputs.streams["stock_movements"], MAIN_SITE
    ).filter(has_goods_key)
    quantity_dfs = [
        expected_df.select(*GOODS_KEY, null_as_zero("qty").alias("forecast")),
        received_df.select(
            "movement_id", *GOODS_KEY, null_as_zero("qty").alias("actual")
        ).dropDuplicates(["movement_id"]),
    ]
    forecast = F.sum("forecast")
    actual = F.sum("actual")
    status_conditions = {
        "AWAITED": actual.isNull(),
        "UNANNOUNCED": forecast.isNull(),
        "MATCHED": forecast == actual,
    }
    reconciled_df = (
        union_by_name(quantity_dfs)
        .groupBy(*GOODS_KEY)
        .agg(
            null_as_zero(forecast).alias("forecast_qty"),
            null_as_zero(actual).alias("actual_qty"),
            classify(status_conditions, otherwise="DIFFERENT").alias("status"),
        )
    )
    return {"matches": build_upsert_writer(reconciled_df, matches, GOODS_KEY)}


MATCHING_STREAM = StreamJob(
    "inbound_matching",
    ["expected_inbound", "stock_movements"],
    MATCHES_LAYOUT,
    _build_writers,
)


def stream_inbound_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Stream expected and received goods into a table with the match status of each support and SKU."""
    return MATCHING_STREAM.replay(spark, source)

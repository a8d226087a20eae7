"""Maintain the latest stock record per position from the stream of stock changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter

from dockmart.defaults import MAIN_SITE
from dockmart.functions.choices import all_not_null
from dockmart.operators.merge import MergeRule
from dockmart.operators.ranking import first_per_key
from dockmart.plans.stock.places import STOCK_POSITION_KEY, location, filter_on_hand
from dockmart.sources.replica import Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import Table
from dockmart.storage.workspace import staged
from dockmart.streaming.job import StreamInputs, StreamJob, quarantine

_RECENCY_COLUMNS = ["change_ts", "stock_id"]

POSITIONS_LAYOUT = Layout(
    (
        *columns("string", *STOCK_POSITION_KEY),
        Field("stock_id", "bigint"),
        Field("support"),
        Field("qty", "bigint"),
        Field("block_code"),
        Field("change_ts", "timestamp_ntz"),
    )
)


def merge_stock_changes(positions: Table, changes: DataFrame, batch: int) -> None:
    """Upsert a batch of stock units. Only newer rows replace existing ones, so late data and retries are safe."""
    units = filter_on_hand(MAIN_SITE.rows(changes)).withColumn("location", location())
    is_valid = all_not_null([*STOCK_POSITION_KEY, "change_ts"])
    quarantine(units.filter(~is_valid), positions, batch)
    latest_df = first_per_key(
        units.filter(is_valid),
        STOCK_POSITION_KEY,
        [desc(name) for name in _RECENCY_COLUMNS],
    )
    with staged(latest_df.select(POSITIONS_LAYOUT.names)) as staged_df:
        positions.upsert(
            staged_df, MergeRule(STOCK_POSITION_KEY, newer_by=_RECENCY_COLUMNS)
        )


def _build_writers(
    inputs: StreamInputs, positions: Table
) -> dict[str, DataStreamWriter]:
    units = inputs.streams["stock_units"]
    return {
        "positions": units.writeStream.foreachBatch(
            partial(merge_stock_changes, positions)
        )
    }


STOCK_STREAM = StreamJob(
    "stock_upsert", ["stock_units"], POSITIONS_LAYOUT, _build_writers
)


def stream_stock_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Stream stock units into a table with the latest unit per SKU, location, quality and owner."""
    return STOCK_STREAM.replay(spark, source)

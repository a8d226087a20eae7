"""Run Structured Streaming jobs that write to a table.

Each stream reads the Parquet files that replication writes to ``<feed>/<table>/``. Rows can arrive days late
and none may be dropped, so no stream uses a watermark. State is kept on disk in RocksDB, partitioned by key,
and checkpointed alongside the table so that it survives executor loss and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockmart.defaults import REPLAY_CUTOFFS
from dockmart.functions.periods import ChangeWindow
from dockmart.operators.merge import MergeRule
from dockmart.session import is_local
from dockmart.sources.replica import Replica, Source
from dockmart.sources.schemas import SCHEMAS
from dockmart.storage.layout import Layout
from dockmart.storage.table import Table
from dockmart.storage.workspace import new_working_path, scratch_folder, staging

# Approximate micro-batch size when processing a backlog of files.
BATCH_BYTES = 16 * 2**30

# Minimum state store count on a cluster, and maximum in any environment. Each task reports a metric for
# every store in its query, so the size of a batch's metrics grows quadratically with the store count.
CLUSTER_STATE_STORES, MOST_STATE_STORES = 64, 256

# Session config key that overrides the state store count, ignoring the bounds above.
STATE_STORES_SETTING = "spark.dockmart.stateStores"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# How long to wait for one query to terminate before polling the next.
_POLL_SECONDS = 5

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress reports adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamInputs:
    """The streaming and static inputs of a job.

    Attributes:
        streams: streaming DataFrames from the feed, keyed by table name.
        static: opens a current snapshot of the other tables. Files added after a table is opened are not visible.
    """

    streams: Mapping[str, DataFrame]
    static: Callable[[], Replica]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains a target table.

    Attributes:
        name: the job name.
        feeds: the source tables read as streams; all others are static.
        layout: the layout of the target table.
        writers: builds the stream writers, keyed by name, from the inputs and the target table.
    """

    name: str
    feeds: Sequence[str]
    layout: Layout
    writers: Callable[[StreamInputs, Table], Mapping[str, DataStreamWriter]]

    def start(
        self,
        spark: SparkSession,
        source: Source,
        feed: str,
        target: str,
        *,
        every: str | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume the job with trigger interval ``every``. If unset, process the available data and stop."""
        streams = {
            table: spark.readStream.schema(SCHEMAS[table])
            .option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{feed}/{table}")
            for table in self.feeds
        }
        table = Table(spark, target, self.layout)
        table.create_if_missing()
        writers = self.writers(
            StreamInputs(streams, static=lambda: Replica.of(spark, source)), table
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _temporary_settings(spark, _get_query_settings(spark)):
            return [
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{target}/checkpoints/{name}")
                .start()
                for name, writer in writers.items()
            ]

    def run(
        self,
        spark: SparkSession,
        source: Source,
        feed: str,
        target: str,
        *,
        every: str | None = None,
    ) -> None:
        """Call :meth:`start` and await termination. If any query fails, stop all of them."""
        queries = self.start(spark, source, feed, target, every=every)
        try:
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def replay(
        self,
        spark: SparkSession,
        source: Source,
        cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
    ) -> DataFrame:
        """Replay the full source tables into a new table in arrival order and return its rows.

        The job stops at each of ``cutoffs`` and resumes from its checkpoint.
        """
        replica = Replica.of(spark, source)
        target = new_working_path(spark, self.name)
        with scratch_folder(spark, "feed") as feed:
            for start, end in pairwise((datetime.min, *cutoffs, datetime.max)):
                in_window = ChangeWindow(start, end).holds("landed_ts")
                for table in self.feeds:
                    replica[table].filter(in_window).write.mode("append").parquet(
                        f"{feed}/{table}"
                    )
                self.run(spark, replica, feed, target)
        return Table(spark, target, self.layout).read()


def get_state_store_count(spark: SparkSession) -> int:
    """Return the default state store count, used when the session does not set shuffle partitions.

    The count cannot change once checkpointed. A local session has a fixed number of cores, but a cluster
    may have very few when the stream starts and scale to thousands later.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(
        cores if is_local(spark) else max(cores, CLUSTER_STATE_STORES),
        MOST_STATE_STORES,
    )


def build_upsert_writer(
    aggregated_df: DataFrame, table: Table, key: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the groups of a streaming aggregation updated by each micro-batch.

    Rows contain full totals rather than deltas, so retrying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # AQE is disabled in a stateful query's session, so run the merge in the table's session. There the
        # rebalance hint avoids writing one small file per state store in every batch.
        with staging(table.spark) as stage:
            table.upsert(
                stage(batch_df).hint("rebalance"), MergeRule(key, nulls_match=True)
            )

    return aggregated_df.writeStream.foreachBatch(upsert_batch).outputMode("update")


def quarantine(invalid_df: DataFrame, parent_table: Table, batch_id: int) -> None:
    """Append invalid rows to the ``quarantine`` table under ``parent_table``. Retrying a batch is idempotent."""
    Table(
        parent_table.spark, f"{parent_table.path}/quarantine", Layout.of(invalid_df)
    ).append(invalid_df, batch_id)


def _get_query_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for any unset state store settings, plus the state store count.

    Shuffle partitions scale with data volume, so a store count derived from them is capped.
    """
    num_stores = min(
        int(
            spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
            or get_state_store_count(spark)
        ),
        MOST_STATE_STORES,
    )
    defaults = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    return defaults | {
        _SHUFFLE_PARTITIONS_SETTING: spark.conf.get(
            STATE_STORES_SETTING, str(num_stores)
        )
    }


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` and restore the previous values on exit. Queries keep the settings they started with."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

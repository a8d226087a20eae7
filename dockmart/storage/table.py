"""Parquet tables with atomic commits and incremental, merge-on-read writes.

Spark can neither merge into plain Parquet nor overwrite it atomically. Each commit therefore writes its new rows
to a directory under ``data/``, and tombstones (the IDs of the replaced rows) to one under ``retired/``. It then
adds a numbered manifest under ``versions/`` that lists the active directories. Readers use the latest manifest
and exclude deleted rows with an anti-join, so they never see a partial commit or files left by a failed write.
If two writers start from the same version, the second fails with ``FileExistsError``.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from dockmart.operators.joins import semi_join
from dockmart.operators.merge import MergeRule, get_effective_changes, merge_upsert
from dockmart.storage.files import Folder
from dockmart.storage.layout import Field, Layout
from dockmart.storage.workspace import new_working_path

# A row is identified by its write ID, encoded as a partition directory, and its row number within that write.
_ROW_ID_FIELDS = (Field("write_id"), Field("row_no", "bigint"))
_ROW_ID_COLUMNS = [id_field.name for id_field in _ROW_ID_FIELDS]


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 means the table does not exist yet.

    Attributes:
        number: the version number, incremented by each commit.
        writes: the IDs of the active writes under ``data/``.
        retired: the active tombstone directories under ``retired/``.
        added: the ID of the write added by this commit, if any.
        matched_rows: the number of existing rows that matched this commit's condition or keys.
        notes: commit metadata supplied by the writer. A restarted job uses it to check whether its
            change was already committed.
    """

    number: int = 0
    writes: Sequence[str] = ()
    retired: Sequence[str] = ()
    added: Sequence[str] = ()
    matched_rows: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)

    def without_last_write(self) -> Version:
        """Return this snapshot without the rows added by its commit."""
        return replace(
            self,
            writes=[write_id for write_id in self.writes if write_id not in self.added],
        )


class Table:
    """A versioned Parquet table at ``path`` with a declared schema and partitioning."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        self.spark = spark
        self.path = str(path)
        self.layout = layout
        self._versions = Folder(spark, f"{path}/versions")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table using the layout from its latest commit."""
        manifest = _read_latest_version(Folder(spark, f"{path}/versions"))
        if manifest is None:
            raise FileNotFoundError(f"no table has been published at {path}")
        fields = tuple(
            Field(**field_spec) for field_spec in manifest["layout"]["fields"]
        )
        return cls(
            spark, path, Layout(fields, tuple(manifest["layout"]["partition_by"]))
        )

    def version(self) -> Version:
        """Return the latest committed version."""
        manifest = _read_latest_version(self._versions)
        return Version(**manifest["version"]) if manifest else Version()

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self._rows(self.version())

    def create_if_missing(self) -> None:
        """Create an empty table if it does not exist."""
        if not self._versions.has(_version_file_name(1)):
            self._publish(Version(), rows=None)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._publish(Version(self.version().number), self._checked(rows))

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to all rows and overwrite the table with the result. Intended for small tables."""
        base = self.version()
        self._publish(Version(base.number), self._checked(transform(self._rows(base))))

    def append(self, rows: DataFrame | None, batch: int | str) -> None:
        """Append ``rows``, if any, under the ID ``batch``. Retrying the last batch replaces its earlier write."""
        current = self.version()
        base = (
            current.without_last_write()
            if current.notes.get("batch") == batch
            else current
        )
        self._publish(
            base, None if rows is None else self._checked(rows), {"batch": batch}
        )

    def replace_where(self, condition: Column, rows: DataFrame) -> None:
        """Replace existing rows that match ``condition`` with the ``rows`` that match it."""
        self._change(
            lambda target_df: target_df.filter(condition),
            lambda _: self._checked(rows).filter(condition),
        )

    def replace_keys(self, keys: DataFrame, rows: DataFrame, **notes: Any) -> None:
        """Delete existing rows that match ``keys`` on all of its columns, and insert ``rows``."""
        self._change(
            lambda target_df: semi_join(target_df, keys, keys.columns),
            lambda _: self._checked(rows),
            notes,
        )

    def upsert(self, changes: DataFrame, rule: MergeRule, **notes: Any) -> None:
        """Upsert ``changes``, which must have one row per key.

        The input is evaluated more than once, so materialize it first if it is expensive to compute.
        """
        changes = self._checked(changes)

        def find_matches(target_df: DataFrame) -> DataFrame:
            for name in set(self.layout.partition_by).intersection(rule.key):
                partition_values = [
                    row[name] for row in changes.select(name).distinct().collect()
                ]
                target_df = target_df.filter(
                    col(name).isin(partition_values) | col(name).isNull()
                )
            return rule.meet(target_df, changes.select(*rule.key), "left_semi")

        def merge_changes(matched_df: DataFrame | None) -> DataFrame:
            if matched_df is None:
                return changes
            # Without newer_by, every matched row is replaced, so there is no need to check for rows to retain.
            return (
                merge_upsert(matched_df, changes, rule)
                if rule.newer_by
                else get_effective_changes(changes, matched_df, rule)
            )

        # With newer_by, an existing row may take precedence over its update, so all of its columns are needed.
        self._change(
            find_matches,
            merge_changes,
            notes,
            self.layout.names if rule.newer_by else [*rule.key, *rule.keep],
        )

    def compact(self) -> None:
        """Compact earlier writes into one, dropping deleted rows. Preserve the last commit's write and metadata."""
        base = self.version()
        to_compact = base.without_last_write()
        if len(to_compact.writes) > 1 or to_compact.retired:
            write_id = self.write_rows(self._rows(to_compact).hint("rebalance"))
            self._record(
                replace(
                    base,
                    number=base.number + 1,
                    writes=[write_id, *base.added],
                    retired=(),
                )
            )

    def write_rows(self, rows: DataFrame) -> str:
        """Write ``rows`` without committing them and return the write ID."""
        write_id = uuid4().hex
        partition_cols = self.layout.partition_by
        # Rebalancing stops each task from writing to every partition and splits skewed partitions across tasks.
        output_df = rows.hint("rebalance", *partition_cols) if partition_cols else rows
        numbered_df = output_df.withColumn("row_no", monotonically_increasing_id())
        numbered_df.write.partitionBy(*partition_cols).parquet(
            f"{self.path}/data/write_id={write_id}"
        )
        return write_id

    def _change(
        self,
        find_matches: Callable[[DataFrame], DataFrame],
        build_replacements: Callable[[DataFrame | None], DataFrame],
        notes: Mapping[str, Any] | None = None,
        required_cols: Sequence[str] = (),
    ) -> None:
        """Tombstone the matched rows and commit replacements built from their ``required_cols``."""
        base = self.version()
        matched_df = None
        matched_count = 0
        if base.writes:
            tombstone_id = uuid4().hex
            tombstones_df = self._in_force(
                find_matches(self._written(base)), base
            ).select(*_ROW_ID_COLUMNS, *required_cols)
            tombstones_df.write.parquet(f"{self.path}/retired/{tombstone_id}")
            materialized_df = self.spark.read.schema(tombstones_df.schema).parquet(
                f"{self.path}/retired/{tombstone_id}"
            )
            if matched_count := materialized_df.count():
                base = replace(base, retired=[*base.retired, tombstone_id])
                matched_df = self.layout.conform(materialized_df)
        self._publish(base, build_replacements(matched_df), notes, matched_count)

    def _publish(
        self,
        base: Version,
        rows: DataFrame | None,
        notes: Mapping[str, Any] | None = None,
        matched_rows: int = 0,
    ) -> None:
        added = [] if rows is None else [self.write_rows(rows)]
        self._record(
            Version(
                base.number + 1,
                [*base.writes, *added],
                base.retired,
                added,
                matched_rows,
                notes or {},
            )
        )

    def _record(self, version: Version) -> None:
        manifest = {"version": asdict(version), "layout": asdict(self.layout)}
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(manifest)
        )

    def _checked(self, rows: DataFrame) -> DataFrame:
        if missing := self.layout.gaps(rows).unfilled:
            raise ValueError(f"rows for {self.path} lack the columns {missing}")
        return self.layout.conform(rows)

    def _rows(self, version: Version) -> DataFrame:
        if not version.writes:
            return self.layout.rows(self.spark, [])
        return self.layout.conform(self._in_force(self._written(version), version))

    def _written(self, version: Version) -> DataFrame:
        data_path = f"{self.path}/data"
        reader = self.spark.read.schema(self.layout.plus(*_ROW_ID_FIELDS).ddl).option(
            "basePath", data_path
        )
        return reader.parquet(
            *(f"{data_path}/write_id={write_id}" for write_id in version.writes)
        )

    def _in_force(self, df: DataFrame, version: Version) -> DataFrame:
        if not version.retired:
            return df
        tombstone_paths = (
            f"{self.path}/retired/{tombstone_id}" for tombstone_id in version.retired
        )
        return df.join(
            self.spark.read.schema(Layout(_ROW_ID_FIELDS).ddl).parquet(
                *tombstone_paths
            ),
            _ROW_ID_COLUMNS,
            "left_anti",
        )


def publish_table(
    rows: DataFrame, layout: Layout, target: str | None, name: str
) -> DataFrame:
    """Create or replace the table at ``target`` and read it back.

    If no target is given, write to a new working directory prefixed with ``name``.
    """
    spark = rows.sparkSession
    table = Table(spark, target or new_working_path(spark, name), layout)
    table.replace(rows)
    return table.read()


def compact_table(spark: SparkSession, source: str) -> DataFrame:
    """Compact the table at ``source`` and return its rows.

    Reads slow down as commits accumulate. Schedule compaction when there are no concurrent writers.
    """
    table = Table.open(spark, source)
    table.compact()
    return table.read()


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _read_latest_version(versions: Folder) -> dict[str, Any] | None:
    """Read the latest manifest, if any. Version numbers are contiguous, so it is found by binary search."""

    def is_missing(number: int) -> bool:
        return not versions.has(_version_file_name(number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    return (
        json.loads(versions.read_text(_version_file_name(latest))) if latest else None
    )

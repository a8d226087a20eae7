"""A single interface for jobs to read the replicated source tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import cache
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dockmart.functions.times import timestamp_ntz_literal
from dockmart.operators.joins import semi_join
from dockmart.sources.schemas import SCHEMAS


class Replica:
    """Source tables accessed by name, e.g. ``replica["prep_lines"]``. Tables are loaded lazily on first access."""

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        self._read = cache(read_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Replica:
        """Create a replica from a directory of ``<table>.parquet`` tables, or return an existing replica as is."""
        if isinstance(source, Replica):
            return source
        return cls(
            lambda table: spark.read.schema(SCHEMAS[table]).parquet(
                f"{source}/{table}.parquet"
            )
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Replica:
        """Create a replica from a catalog database, conforming its tables to the declared schemas."""
        return cls(
            lambda table: spark.table(f"{database}.{table}").to(
                StructType.fromDDL(SCHEMAS[table])
            )
        )

    def replacing(self, **overrides: DataFrame) -> Replica:
        """Return a replica with the named tables replaced by the given DataFrames."""
        if unknown_tables := sorted(overrides.keys() - SCHEMAS.keys()):
            raise ValueError(f"not source tables: {unknown_tables}")
        return Replica(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def narrowed(
        self, tables: Iterable[str], to: DataFrame, on: Sequence[str]
    ) -> Replica:
        """Return a replica with ``tables`` filtered by a semi join against ``to``, using the join keys ``on``.

        As long as the key set is small enough to broadcast, the tables are still scanned but avoid a full shuffle.
        """
        return self.replacing(
            **{name: semi_join(self[name], to, on) for name in tables}
        )

    def landed_before(self, cutoff: datetime | None, tables: Iterable[str]) -> Replica:
        """Return a replica with ``tables`` filtered to rows landed before ``cutoff``; ``None`` keeps all rows."""
        if cutoff is None:
            return self
        is_before_cutoff = col("landed_ts") < timestamp_ntz_literal(cutoff)
        return self.replacing(
            **{table: self[table].filter(is_before_cutoff) for table in tables}
        )

    def without_deleted(self) -> Replica:
        """Return a replica that excludes rows soft-deleted by the CDC tool."""

        def read_active_rows(table: str) -> DataFrame:
            df = self[table]
            return (
                df.filter(col("deleted_ts").isNull())
                if "deleted_ts" in df.columns
                else df
            )

        return Replica(read_active_rows)


# Input accepted by every job: a directory of Parquet tables, or a replica.
Source = str | PathLike | Replica

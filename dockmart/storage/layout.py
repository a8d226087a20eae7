"""Declared table layouts: column names, types and order, plus constraints from downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum string length or number of integer digits."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class LayoutDiff:
    """A DataFrame's extra (``dropped``) and missing (``unfilled``) columns relative to a layout."""

    dropped: list[str]
    unfilled: list[str]


@dataclass(frozen=True)
class Layout:
    """A table's schema and partition columns."""

    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame) -> Layout:
        """Create a layout from the schema of ``df``, without constraints."""
        return cls(tuple(Field(name, data_type) for name, data_type in df.dtypes))

    @property
    def names(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def plus(self, *fields: Field) -> Layout:
        """Return a copy with ``fields`` appended."""
        return replace(self, fields=(*self.fields, *fields))

    def led_by(self, name: str) -> Layout:
        """Return a copy with the named column moved to the front."""
        return replace(
            self,
            fields=tuple(sorted(self.fields, key=lambda field: field.name != name)),
        )

    def widened(self, **widths: int) -> Layout:
        """Return a copy with new widths for the named columns."""
        return replace(
            self,
            fields=tuple(
                replace(f, width=widths.get(f.name, f.width)) for f in self.fields
            ),
        )

    def unpartitioned(self) -> Layout:
        """Return an unpartitioned copy, for tables that are too small to partition."""
        return replace(self, partition_by=())

    def rows(self, spark: SparkSession, records: Sequence[Sequence]) -> DataFrame:
        """Create a small DataFrame with this layout from ``records``, which must not contain nulls.

        The rows are built from literals, so no Python worker is needed.
        """
        single_row_df = spark.range(0, 1, numPartitions=1)
        if not records:
            return self.conform(single_row_df.limit(0))
        literals = (
            struct(*(lit(str(value)) for value in record)) for record in records
        )
        return self.conform(
            single_row_df.select(inline(array(*literals))).toDF(*self.names)
        )

    def gaps(self, df: DataFrame) -> LayoutDiff:
        """Return the columns that :meth:`conform` would drop from ``df`` and those it would fill with nulls."""
        actual_columns = df.columns
        expected_columns = self.names
        return LayoutDiff(
            dropped=[name for name in actual_columns if name not in expected_columns],
            unfilled=[name for name in expected_columns if name not in actual_columns],
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this schema, filling missing columns with nulls. Strings are not truncated."""
        quoted_columns = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({quoted_columns.get(f.name, 'NULL')} AS {f.type}) AS `{f.name}`"
                for f in self.fields
            )
        )


def columns(data_type: str, *names: str) -> tuple[Field, ...]:
    """Create an unconstrained field of ``data_type`` for each name."""
    return tuple(Field(name, data_type) for name in names)

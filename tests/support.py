"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, spark_partition_id, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockmart import Table
from dockmart.sources.schemas import SCHEMAS
from dockmart.statements import load_statement

Rows = Sequence[Mapping]
TablesFactory = Callable[..., str]

# Defaults for columns omitted from a test row. Any other omitted column is null.
ROW_DEFAULTS = {
    "depot": "001",
    "activity": "100",
    "prep_year": 25,
    "landed_ts": datetime(2025, 8, 1),
}

# Lower Spark's size thresholds so that it plans small test data the same way as large tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def sample_folder(scale: str) -> str:
    """Return the folder containing the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write ``rows`` of a source table to one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([{**ROW_DEFAULTS, **row} for row in rows], schema), path
    )


def write_tables(folder: Path, **rows_by_table: Rows) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def count_rows_on_disk(table: Table) -> int:
    """Count the rows in all data files of ``table``, including rows that are no longer current."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table.path, "data").rglob("*.parquet")
    )


def run_duckdb_query(folder: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run ``query`` in DuckDB over the source tables in ``folder``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(query)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a relative tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_rows(df: DataFrame, columns: str, *expected: tuple) -> None:
    """Assert that selecting the space-separated ``columns`` from ``df`` gives the ``expected`` rows, in any order."""
    assert_same_rows(df.select(columns.split()).collect(), expected)


def assert_matches_statement(df: DataFrame, statement_name: str, folder: str) -> int:
    """Assert that ``df`` has the columns and rows of the SQL statement run over ``folder``. Return the row count."""
    expected = run_duckdb_query(folder, load_statement(statement_name))
    assert df.columns == expected.columns
    actual_rows = df.collect()
    assert_same_rows(actual_rows, expected.fetchall())
    return len(actual_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def max_rows_per_task(df: DataFrame) -> int:
    """Return the largest output partition's row count. All columns are referenced so no plan step is pruned."""
    partition_counts_df = df.groupBy(spark_partition_id()).agg(
        count(to_json(struct("*")))
    )
    return max(row_count for _, row_count in partition_counts_df.collect())

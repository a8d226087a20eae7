"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockmart.storage.files import resolve_hadoop_path
from dockmart.storage.workspace import new_working_path

# A batch of output rows, as a mapping from column name to values.
Columns = Mapping[str, Iterable]

# Maximum input batch size, unless a single row exceeds it. Intermediate arrays use tens of times as much memory.
BATCH_BYTES = 8 * 2**20

_PACKAGE_DIR = Path(__file__).parents[1]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_oversized_batch(batch)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each record batch. It is never called with an empty batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, key: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding group sizes."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*key).applyInArrow(process_group, schema)


def as_columns(records: Iterable[tuple], column_names: Iterable[str]) -> Columns:
    """Transpose ``records``, which may be empty, into named columns."""
    records = list(records)
    return {
        name: [record[index] for record in records]
        for index, name in enumerate(column_names)
    }


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so it does not need to be installed on them."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        "dockmart-library-" in name for name in sc.listFiles
    ):
        return
    archive = io.BytesIO()
    with ZipFile(archive, "w", ZIP_DEFLATED, strict_timestamps=False) as zip_file:
        for module in _PACKAGE_DIR.rglob("*.py"):
            zip_file.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = f"{new_working_path(spark, 'dockmart-library')}.zip"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(archive.getvalue())
    sc.addPyFile(fs.makeQualified(hadoop_path).toString())


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _split_oversized_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        midpoint = batch.num_rows // 2
        yield from _split_oversized_batch(batch.slice(0, midpoint))
        yield from _split_oversized_batch(batch.slice(midpoint))
    elif batch.num_rows:
        yield batch

"""Working folders under ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike blocks held by executors they survive the loss
of any machine, and later steps see their true size and read only the columns they need.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dockmart.session import is_local
from dockmart.storage.files import resolve_hadoop_path

# Evaluates a DataFrame once and returns the materialized copy.
Stage = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockmart-"))
    return sc.getCheckpointDir()


def new_working_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/dockmart/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path from :func:`new_working_path` and delete it on exit."""
    folder = new_working_path(spark, purpose)
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


def materialize(
    rows: DataFrame, purpose: str, *, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating their lineage."""
    return _written(
        rows,
        new_working_path(rows.sparkSession, purpose),
        rows.sparkSession,
        compression,
    )


def make_iteration_materializer(spark: SparkSession, purpose: str) -> Stage:
    """Return a function like :func:`materialize` that deletes the previous iteration's output after each write."""
    folders = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        folders.append(new_working_path(spark, purpose))
        materialized_df = _written(rows, folders[-1], spark)
        if len(folders) > 1:
            _delete_folder(spark, folders.pop(0))
        return materialized_df

    return materialize_iteration


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose results are bound to ``spark`` and deleted on exit."""
    with scratch_folder(spark, "staged") as folder:
        yield lambda rows: _written(rows, f"{folder}/{uuid4().hex}", spark)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows`` and delete it on exit."""
    with staging(rows.sparkSession) as stage:
        yield stage(rows)


def _written(
    rows: DataFrame, folder: str, spark: SparkSession, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)

"""SparkSession setup and default configuration for the mart's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Let adaptive query execution (AQE) split skewed join and output partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing a Python call site for every column expression dominates planning time for wide fact tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default codegen cache holds, so each run would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # AQE regenerates the plan description after every stage, and a full one costs more than running a small stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("dockmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which reflects the data volume the session is sized for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"

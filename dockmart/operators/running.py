"""Running totals and exact percentiles over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, posexplode, spark_partition_id

from dockmart.functions.measures import value_if, null_as_zero
from dockmart.operators.joins import lookup_join
from dockmart.storage.workspace import materialize


def interval_boundary_counts(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Count the interval ``starts`` and ``ends`` per boundary point ``at``, ignoring empty intervals.

    Their cumulative difference is the number of open intervals, at a cost independent of interval length.
    """
    bounds = intervals.filter(col(start_col) < col(end_col)).select(
        posexplode(array(start_col, end_col)).alias("side", "at")
    )
    return bounds.groupBy("at").agg(
        count_if(col("side") == 0).alias("starts"),
        count_if(col("side") == 1).alias("ends"),
    )


def running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``overall_<name>`` per key for each of ``measures``.

    ``order_by`` must be unique within a key. A window partitioned by the key alone would sort a large group in
    one task. Instead the rows are range-partitioned, and each partition's cumulative sum is offset by the
    totals of the preceding partitions. The partitioned data is materialized because range boundaries are
    sampled and must be identical for both reads.
    """
    partitioned = df.repartitionByRange(*key, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_key = ["_range", *key]

    key_window = Window.partitionBy(*key)
    preceding_window = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals = partitioned.groupBy(*range_key).agg(
        *(F.sum(expr).alias(f"_sum_{name}") for name, expr in measures.items())
    )
    offsets = range_totals.select(
        *range_key,
        *(
            null_as_zero(F.sum(f"_sum_{name}").over(preceding_window)).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(
            null_as_zero(F.sum(f"_sum_{name}").over(key_window)).alias(
                f"overall_{name}"
            )
            for name in measures
        ),
    )

    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup_join(
        partitioned, offsets, range_key, "inner", nulls_match=True
    ).withColumns(
        {
            f"running_{name}": col(f"running_{name}")
            + null_as_zero(F.sum(expr).over(running_window))
            for name, expr in measures.items()
        }
    )


def nearest_rank_percentile(value_col: str, count_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest ``value_col`` whose cumulative frequency reaches ``percent``.

    Expects a histogram of ``value_col`` with :func:`running_totals` already applied to ``count_col``.
    """
    return F.min(
        value_if(
            value_col,
            col(f"running_{count_col}") * 100 >= col(f"overall_{count_col}") * percent,
        )
    )

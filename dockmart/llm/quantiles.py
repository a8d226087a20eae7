"""Mergeable quantile sketches, stored as DataFrame rows.

A sketch counts values in geometrically growing buckets (Masson et al., "DDSketch", 2019). Its size depends
on the value range rather than the row count. Sketches merge by summing bucket counts, so quantiles do not
depend on partitioning or on whether the sketch was built in one pass or incrementally.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, ln, when

# Maximum relative error of a quantile estimate.
RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch per key, with the count ``n`` of values in each ``bucket``. Zeros go in the null bucket.

    Values must be non-negative. Nulls are ignored.
    """
    bucket = when(
        col(value_col) > 0, ceil(ln(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    ).alias("bucket")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*key, bucket)
        .agg(count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key by summing their bucket counts."""
    return sketches.groupBy(*key, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, key: Sequence[str], ranks: Mapping[str, float]
) -> DataFrame:
    """Merge the sketches per key and return the total count ``n`` and the estimated quantile at each named rank."""
    key_window = Window.partitionBy(*key)
    cumulative_df = merge_sketches(sketches, key).withColumns(
        {
            "up_to": F.sum("n").over(key_window.orderBy("bucket")),
            "overall": F.sum("n").over(key_window),
        }
    )
    estimate = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    return cumulative_df.groupBy(*key).agg(
        F.sum("n").alias("n"),
        *(
            F.min(when(col("up_to") >= col("overall") * q, estimate)).alias(name)
            for name, q in ranks.items()
        ),
    )

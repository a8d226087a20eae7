"""Select the top-ranked rows per key without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from dockmart.operators.joins import lookup_join


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, grouping null keys together.

    Spark also applies the window group limit before the shuffle, so a hot key shuffles one row per input task.
    """
    return (
        df.withColumn("_place", _row_number(key, order_by))
        .filter(col("_place") == 1)
        .drop("_place")
    )


def max_rows_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return all rows tied for their key's maximum of ``order_cols``. Nulls sort lowest and compare equal.

    Any number of rows may tie, so the maximum is aggregated and joined back instead of ranked in a window.
    """
    sort_key = struct(*order_cols)
    max_df = df.groupBy(*key).agg(F.max(sort_key).alias("_highest"))
    return (
        lookup_join(df, max_df, key, "inner", nulls_match=True)
        .filter(sort_key >= col("_highest"))
        .drop("_highest")
    )


def _row_number(key: Sequence[str], order_by: Sequence[Column]) -> Column:
    return row_number().over(Window.partitionBy(*key).orderBy(*order_by))

"""Union, unpivot and reconciliation operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from dockmart.functions.choices import any_of, classify
from dockmart.functions.measures import null_as_zero


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Grouping the result matches the inputs like a null-safe full outer join, but with a single shuffle
    and map-side partial aggregation of every input.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs`` like :func:`union_by_name`, adding each input's label as a leading ``label_col`` column."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def unpivot_slots(
    df: DataFrame, slot_cols: Sequence[str], position: str, value: str
) -> DataFrame:
    """Unpivot ``slot_cols`` into one row per non-null ``value``, with its 1-based ``position``."""
    exploded = df.select(
        "*", posexplode(array(*slot_cols)).alias(position, value)
    ).drop(*slot_cols)
    return exploded.filter(col(value).isNotNull()).withColumn(
        position, col(position) + 1
    )


def reconcile_totals(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    *,
    left_only: str,
    right_only: str,
    unequal: str,
) -> DataFrame:
    """Return the keys whose totals differ between ``left`` and ``right``, with a ``finding`` for each.

    Each side has the ``key`` columns (matched null-safely) and its own distinctly named measures, which are
    compared by position. Null measures count as 0, so a total is null only when the key is missing on that side.
    """
    left_cols, right_cols = (
        [name for name in df.columns if name not in key] for df in (left, right)
    )
    filled_dfs = [
        df.withColumns({name: null_as_zero(name) for name in measure_cols})
        for df, measure_cols in ((left, left_cols), (right, right_cols))
    ]
    totals = (
        union_by_name(filled_dfs)
        .groupBy(*key)
        .agg(*(F.sum(name).alias(name) for name in left_cols + right_cols))
    )
    finding = classify(
        {
            left_only: col(right_cols[0]).isNull(),
            right_only: col(left_cols[0]).isNull(),
            unequal: any_of(
                col(lhs) != col(rhs)
                for lhs, rhs in zip(left_cols, right_cols, strict=True)
            ),
        }
    )
    return totals.select(
        *key, finding.alias("finding"), *left_cols, *right_cols
    ).filter(col("finding").isNotNull())

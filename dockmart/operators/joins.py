"""Joins that tolerate key skew on the left side.

No broadcast hints are used. Spark broadcasts a side only when its size is below the session's
threshold, and otherwise shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dockmart.functions.choices import all_not_null, null_as_false
from dockmart.functions.periods import ChangeWindow
from dockmart.session import get_shuffle_partitions

# Salts are hash-partitioned, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Adaptive query execution (AQE) splits skewed partitions only when the join reads directly from two
    shuffles and no later step relies on its output partitioning. A plain join to an aggregate breaks the
    first condition, and a join followed by a groupBy on the same key breaks the second. Adding a hash of
    the key to the join condition gives the join its own shuffles, so both conditions always hold.
    """
    _require_same_types(df, lookup_df, on)
    key_aliases = {name: f"_table_{name}" for name in on}
    equality_op = "<=>" if nulls_match else "="
    keys_match = expr(
        " AND ".join(f"`{name}` {equality_op} `{key_aliases[name]}`" for name in on)
    )
    hashes_match = xxhash64(*on) == xxhash64(*key_aliases.values())
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), hashes_match & keys_match, how
    ).drop(*key_aliases.values())


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    placeholder: Column | None = None,
) -> DataFrame:
    """Run a left :func:`lookup_join` on a key that is often null or matches the ``placeholder`` condition.

    Those rows are salted with a hash of ``salt_cols`` to avoid a skewed partition. Lookup rows with a
    placeholder key are replicated for every salt, so the result matches an unsalted join.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    is_placeholder = lit(False) if placeholder is None else placeholder
    salt = when(
        is_placeholder | ~all_not_null(on), pmod(F.hash(*salt_cols), lit(num_salts))
    ).otherwise(0)
    all_salts = explode(
        sequence(lit(0), when(is_placeholder, num_salts - 1).otherwise(0))
    )
    return lookup_join(
        df.withColumn("_salt", salt),
        lookup_df.withColumn("_salt", all_salts),
        [*on, "_salt"],
    ).drop("_salt")


def semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    *,
    nulls_match: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``, e.g. to filter a large table to changed keys.

    Set ``unique`` when the keys are already distinct to skip the deduplication shuffle.
    """
    join_keys = keys_df.select(*on)
    return lookup_join(
        df,
        join_keys if unique else join_keys.distinct(),
        on,
        "left_semi",
        nulls_match=nulls_match,
    )


def anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``keys_df``. Rows with a null in the key are kept."""
    return lookup_join(df, keys_df.select(*on).distinct(), on, "left_anti")


def flag_matching_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``keys_df``. Duplicate keys cause no fan-out."""
    flagged_keys = keys_df.select(*on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, flagged_keys, on).withColumn(
        flag_col, null_as_false(col(flag_col))
    )


def filter_row_or_parent_changed(
    df: DataFrame, parents: DataFrame, on: Sequence[str], window: ChangeWindow
) -> DataFrame:
    """Return the rows of ``df`` whose own or parent's ``change_ts`` falls within ``window``."""
    flagged = flag_matching_keys(
        df, parents.filter(window.holds("change_ts")), on, "_parent_changed"
    )
    return flagged.filter(window.holds("change_ts") | col("_parent_changed")).drop(
        "_parent_changed"
    )


def _require_same_types(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    """Raise if join key types differ, since equal values would hash differently and silently fail to match."""
    for name in on:
        left_type, right_type = (
            df.schema[name].dataType.simpleString() for df in (left, right)
        )
        if left_type != right_type:
            raise TypeError(f"key {name} is {left_type} here and {right_type} there")

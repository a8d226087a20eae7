"""Data quality checks for keys, lookups and schema constraints. Profiles pre-aggregate by key to avoid skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    length,
    lit,
    struct,
    trim,
    when,
)

from dockmart.functions.choices import all_not_null
from dockmart.functions.measures import value_if, null_as_zero, sum_if
from dockmart.functions.text import is_digits
from dockmart.operators.reshape import union_by_name
from dockmart.storage.layout import Field, Layout


def violations(layout: Layout) -> Column:
    """Return a row's violations of the ``layout`` constraints as an array of structs.

    Each struct has ``column_name``, ``rule`` ('NULL', 'LENGTH' or 'DIGITS'), the full ``value`` as a string
    and, for 'LENGTH', ``max_length`` and ``actual_length``.
    """
    violation_exprs = []
    for field, rule, is_violated in _constraint_checks(layout):
        lengths = (
            (field.width, length(field.name)) if rule == "LENGTH" else (None, None)
        )
        details = struct(
            lit(field.name).alias("column_name"),
            lit(rule).alias("rule"),
            col(field.name).cast("string").alias("value"),
            lit(lengths[0]).cast("int").alias("max_length"),
            lit(lengths[1]).cast("int").alias("actual_length"),
        )
        violation_exprs.append(when(is_violated, details))
    return array_compact(array(*violation_exprs))


def rejection_reason(layout: Layout) -> Column:
    """Format a row's ``layout`` violations as a string, e.g. 'brand: LENGTH, qty: DIGITS', or '' if it is valid."""
    return concat_ws(
        ", ",
        *(
            when(is_violated, f"{f.name}: {rule}")
            for f, rule, is_violated in _constraint_checks(layout)
        ),
    )


def _constraint_checks(layout: Layout) -> Iterator[tuple[Field, str, Column]]:
    for field in layout.fields:
        if field.required:
            yield field, "NULL", col(field.name).isNull()
        if field.width is not None and field.type == "string":
            yield field, "LENGTH", length(field.name) > field.width
        elif field.width is not None:
            max_value = 10**field.width - 1
            yield field, "DIGITS", ~col(field.name).between(-max_value, max_value)


def count_rows_per_key(
    df: DataFrame, key: Sequence[str], count_col: str = "key_rows"
) -> DataFrame:
    """Count the rows for each value of ``key``, grouping nulls together."""
    return df.groupBy(*key).agg(count("*").alias(count_col))


def key_profile(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary of the uniqueness and completeness of ``key`` in ``df``."""
    row_count = col("key_rows")
    key_not_null = all_not_null(key)
    return count_rows_per_key(df, key).agg(
        sum_if(row_count).alias("fact_rows"),
        sum_if(row_count, ~key_not_null).alias("null_key_rows"),
        count_if(key_not_null).alias("distinct_keys"),
        count_if(key_not_null & (row_count > 1)).alias("repeated_keys"),
        sum_if(row_count - 1, key_not_null).alias("surplus_rows"),
        null_as_zero(F.max(value_if(row_count, key_not_null))).alias("largest_group"),
    )


def fanout_profile(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a one-row summary of the fan-out from joining ``left`` to ``right``, without running the join."""
    tagged_dfs = [
        left.select(*on, lit(1).alias("_left")),
        right.select(*on, lit(1).alias("_right")).dropna(),
    ]
    key_counts = (
        union_by_name(tagged_dfs)
        .groupBy(*on)
        .agg(count("_left").alias("_left"), count("_right").alias("_right"))
    )
    left_count = col("_left")
    match_count = col("_right")
    return key_counts.filter(left_count > 0).agg(
        sum_if(left_count).alias("left_rows"),
        sum_if(left_count, match_count == 0).alias("unmatched_rows"),
        sum_if(left_count, match_count > 1).alias("multiplied_rows"),
        sum_if(left_count * (match_count - 1), match_count > 1).alias("extra_rows"),
        null_as_zero(F.max(match_count)).alias("max_matches"),
    )


def text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile nulls, blanks, distinct values, maximum length and numeric strings per column, in a single scan."""
    unpivoted = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    column_spine = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    value_counts = union_by_name(
        [count_rows_per_key(unpivoted, ["column_name", "value"]), column_spine]
    )
    value = col("value")
    row_count = col("key_rows")
    return value_counts.groupBy("column_name").agg(
        sum_if(row_count, value.isNull()).alias("null_rows"),
        sum_if(row_count, trim(value) == "").alias("blank_rows"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        sum_if(row_count, is_digits(value)).alias("numeric_rows"),
        sum_if(row_count, is_digits(value) & value.like("0_%")).alias(
            "leading_zero_rows"
        ),
    )

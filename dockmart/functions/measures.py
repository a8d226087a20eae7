"""Quantity expressions and conditional aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, least, lit, when


def null_as_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def value_if(value: Column | str, condition: Column | None) -> Column:
    """Null out ``value`` in rows that do not match the optional ``condition``, so that aggregates skip them."""
    column = col(value) if isinstance(value, str) else value
    return column if condition is None else when(condition, column)


def sum_if(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if there are none."""
    return null_as_zero(F.sum(value_if(value, condition)))


def count_distinct_if(value: Column | str, condition: Column | None = None) -> Column:
    """Count distinct non-null values in rows matching ``condition``."""
    return count_distinct(value_if(value, condition))


def signed_quantity(quantity_col: str = "qty", sign_col: str = "sign") -> Column:
    """Return the journal quantity, negated unless its sign is '+'. A null quantity is treated as 0."""
    quantity = null_as_zero(quantity_col)
    return when(col(sign_col) == "+", quantity).otherwise(-quantity)


def cap_quantity(quantity: Column, limit: Column) -> Column:
    """Cap ``quantity`` at ``limit``, returning null if either is null (``least`` alone skips nulls)."""
    return when(quantity.isNotNull() & limit.isNotNull(), least(quantity, limit))

"""Boolean conditions, ordered classification rules and code mappings."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND."""
    return reduce(operator.and_, conditions)


def null_as_false(condition: Column) -> Column:
    """Treat a null ``condition`` as false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all ``columns`` are non-null."""
    return all_of(col(column).isNotNull() for column in columns)


def as_flag(condition: Column) -> Column:
    """Encode ``condition`` as a fact table flag: '1' if true, otherwise '0'."""
    return when(condition, "1").otherwise("0")


def classify(
    rules: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise``. Rules that evaluate to null are skipped."""
    (first_label, first_rule), *remaining_rules = rules.items()
    case_expr = when(first_rule, first_label)
    for label, rule in remaining_rules:
        case_expr = case_expr.when(rule, label)
    return case_expr.otherwise(otherwise)


def map_codes(
    code: Column, mapping: Mapping, otherwise: Column | None = None
) -> Column:
    """Look up ``code`` in ``mapping``. Unmapped codes return ``otherwise``, which defaults to null."""
    lookup_map = create_map(
        *(lit(value) for entry in mapping.items() for value in entry)
    )
    mapped_value = try_element_at(lookup_map, code)
    return mapped_value if otherwise is None else coalesce(mapped_value, otherwise)

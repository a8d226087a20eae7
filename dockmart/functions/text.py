"""String expressions for document number formatting, hash keys and concatenation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    md5,
    sort_array,
    struct,
    transform,
    when,
)

from dockmart.functions.choices import any_of


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad ``number`` with zeros to exactly ``width`` characters. Longer values are truncated on the right."""
    return lpad(number.cast("string"), width, "0")


def format_document_number(
    year_col: str, number_col: str, separator: str = "/"
) -> Column:
    """Format a prep or receipt number as printed on documents, e.g. '25/000012345'. Null if either part is null."""
    return concat(
        zero_pad(col(year_col), 2), lit(separator), zero_pad(col(number_col), 9)
    )


def concat_columns(
    columns: Iterable[str], separator: str = "", *, null_as: str | None = None
) -> Column:
    """Concatenate ``columns`` as strings. Any null makes the result null, unless ``null_as`` is set to replace it."""
    parts = [col(column).cast("string") for column in columns]
    if null_as is not None:
        parts = [coalesce(part, lit(null_as)) for part in parts]
    delimited_parts = [expr for part in parts for expr in (lit(separator), part)]
    return concat(*delimited_parts[1:])


def hash_key(prefix: str, text: Column) -> Column:
    """Build a fact table surrogate key as the MD5 hex digest of ``prefix`` followed by ``text``."""
    return md5(concat(lit(prefix), text))


def starts_with_any(text: Column, *prefixes: str) -> Column:
    """Return whether ``text`` starts with any of ``prefixes``."""
    return any_of(text.startswith(prefix) for prefix in prefixes)


def is_digits(text: Column) -> Column:
    """Return whether ``text`` is non-empty and contains only the digits 0-9."""
    return text.rlike(r"\A[0-9]+\z")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def sorted_texts(entries: Column, position: str, text: str) -> Column:
    """Extract non-null ``text`` fields from an array of structs, sorted by ``position`` (nulls last), then text."""
    sortable_entries = transform(
        F.filter(entries, lambda entry: entry[text].isNotNull()),
        lambda entry: struct(
            entry[position].isNull().alias("unplaced"),
            entry[position].alias("position"),
            entry[text].alias("text"),
        ),
    )
    return sort_array(sortable_entries)["text"]

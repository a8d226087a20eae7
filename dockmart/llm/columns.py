"""Corpus column expressions shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# A word is any sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches the type of a row key read from a file. Casting the join key would lose the existing partitioning.
ROW_KEY_TYPE = "struct<doc_id: long, content: long>"


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions. Select ``row.*`` to unpack them."""
    return struct("*").alias("row")


def row_key(*content_cols: str) -> Column:
    """Build a ``row_key`` that identifies a row even if its id is null or not unique. Duplicate rows share a key."""
    return (
        struct(document_id(), xxhash64(text_or_empty(), *content_cols))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def extract_words(text: Column) -> Column:
    """Extract the words of ``text``, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Used directly in a lambda, it is evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]

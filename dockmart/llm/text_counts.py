"""Document-level text statistics as Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from dockmart.llm.columns import WORD_PATTERN, let, extract_words

# Characters that are common in markup and spam, and rare in prose.
SYMBOL_PATTERN = "[#*$%&|<>]"

COUNT_FIELDS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]


def text_counts(text: Column) -> Column:
    """Return a struct of the :data:`COUNT_FIELDS` for ``text``, which must not be null.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated word
    trigram, including its first occurrence.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count_exprs[name].cast("long").alias(name) for name in COUNT_FIELDS)
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, found by sorting.

    Integers sort much faster than strings, so each trigram is first packed into a long, with its hash in the
    high bits and its position in the low bits. Only the few with duplicate hashes are then compared as text.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_trigram(pos: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(pos)).cast("long"), 32) + pos

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(pos)).alias("run"), pos.alias("place")
        )

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _items_with_duplicate_keys(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _items_with_duplicate_keys(
        transform(candidates, unpack_trigram), lambda trigram: trigram["run"]
    )
    covered_positions = flatten(
        transform(duplicates["place"], lambda pos: array(pos, pos + 1, pos + 2))
    )
    return size(array_distinct(covered_positions))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the ``items`` whose ``key`` occurs more than once. Sorting the items must also order them by key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), find_adjacent_duplicates)

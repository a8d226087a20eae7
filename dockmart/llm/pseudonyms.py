"""Format-preserving pseudonymization of personally identifiable information (PII).

A keyed Feistel network permutes the valid values of each format: a card number maps to another with a correct
check digit, and a date to another valid date. The mapping is one-to-one and consistent across documents and
runs, with no lookup table. It therefore runs as a projection of built-in Spark functions and requires
no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from dockmart.llm.columns import document_id, let
from dockmart.llm.identifiers import IDENTIFIER_TYPES, IdentifierType, replace_matches

ROUNDS = 10

# Texts with none of these characters are skipped, so every identifier pattern must require at least one.
_PREFILTER_PATTERN = "[0-9@]"


def pseudonymize(
    docs_df: DataFrame,
    key: str,
    identifier_types: Sequence[IdentifierType] = IDENTIFIER_TYPES,
) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text``, and the count and ``kinds`` of the replaced values.

    Numbers and dates that fail validation are left unchanged, as is all other text. An email address's suffix
    and letters from other scripts are preserved, as is the digit after a phone number's plus sign. As in any
    random permutation, on average one value per format maps to itself.

    Null and empty texts are unchanged, and long texts are searched in full. Rows are processed independently, so
    null ids and duplicate rows are preserved. Empty input gives empty output.

    Anyone with ``key`` can reverse this. It is a literal in the query plan, so secure the event logs like the key.
    """
    return _rewrite_identifiers(docs_df, key, identifier_types, undo=False)


def depseudonymize(
    docs_df: DataFrame,
    key: str,
    identifier_types: Sequence[IdentifierType] = IDENTIFIER_TYPES,
) -> DataFrame:
    """Restore the original values replaced by :func:`pseudonymize`."""
    return _rewrite_identifiers(docs_df, key, identifier_types, undo=True)


def feistel(digits: Column, radices: Column, key: str, undo: bool = False) -> Column:
    """Apply a keyed permutation to an array of mixed-radix ``digits``, each less than its entry in ``radices``.

    The halves of the network are the even and odd positions. Each round adds a keyed hash of one half to the
    digits of the other, modulo their radices. ``undo`` inverts this by subtracting in reverse round order.
    """
    round_indices = lit(sorted(range(ROUNDS), reverse=undo))

    def apply_network(bases: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            fixed_half = F.filter(
                state, lambda _, position: (position + round_index) % 2 == 1
            )
            message = concat(array(round_index), bases, fixed_half).cast(
                "array<string>"
            )

            def update_state(digest: Column) -> Column:
                def shift_digit(digit: Column, position: Column) -> Column:
                    offset = pmod(xxhash64(digest, position), bases[position]).cast(
                        "int"
                    )
                    new_digit = pmod(
                        digit - offset if undo else digit + offset, bases[position]
                    )
                    return when((position + round_index) % 2 == 0, new_digit).otherwise(
                        digit
                    )

                return transform(state, shift_digit)

            return let(sha2(concat_ws(",", lit(key), message), 384), update_state)

        return aggregate(round_indices, digits.cast("array<int>"), apply_round)

    return let(radices, apply_network)


def _rewrite_identifiers(
    docs_df: DataFrame, key: str, identifier_types: Sequence[IdentifierType], undo: bool
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    combined_pattern = "|".join(
        identifier_type.pattern for identifier_type in identifier_types
    )

    def build_replacement(value: Column) -> Column:
        def try_rewrite(identifier_type: IdentifierType) -> Column:
            new_value = identifier_type.rewrite(
                value, partial(feistel, key=f"{identifier_type.name},{key}", undo=undo)
            )
            replacement = struct(
                lit(identifier_type.name).alias("kind"),
                value.alias("old"),
                new_value.alias("new"),
            )
            return when(value.rlike(f"^(?:{identifier_type.pattern})$"), replacement)

        return coalesce(*map(try_rewrite, identifier_types))

    def build_result(matches: Column) -> Column:
        replaced_types = F.filter(matches, lambda match: match["new"].isNotNull())[
            "kind"
        ]
        replacements = transform(
            matches, lambda match: coalesce(match["new"], match["old"])
        )
        return struct(
            when(
                size(replaced_types) > 0,
                replace_matches(text, combined_pattern, replacements),
            )
            .otherwise(text)
            .alias("text"),
            size(replaced_types).cast("long").alias("n_replaced"),
            sort_array(array_distinct(replaced_types)).alias("kinds"),
        )

    text = col("text").cast("string")
    candidates = regexp_extract_all(
        when(text.rlike(_PREFILTER_PATTERN), text).otherwise(""),
        lit(combined_pattern),
        0,
    )
    return docs_df.select(
        document_id(),
        inline(array(let(transform(candidates, build_replacement), build_result))),
    )

"""Detection, validation and parsing of PII identifiers for format-preserving pseudonymization.

Each identifier type encodes a value as an array of mixed-radix digits and decodes such arrays back to the original
format. Every array represents a valid value, so a permutation of the arrays is a permutation of the valid values.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    left,
    length,
    lit,
    lpad,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    split,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

from dockmart.llm.columns import let

# Maps an array of digits and an array of their radices to new digits within the same radices.
Permutation = Callable[[Column, Column], Column]

# Each character is replaced by one from the same alphabet.
ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
]

MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Dates are permuted within a range of 270 x 270 days, from FIRST_DAY to August 2099.
FIRST_DAY, DAY_RADIX = date(1900, 1, 1), 270


@dataclass(frozen=True)
class IdentifierType:
    """A PII type. ``rewrite`` maps a value matching ``pattern`` to its pseudonym, or to null if it is invalid."""

    name: str
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding element of ``replacements``."""
    return concat_ws(
        "",
        zip_with(
            split(text, pattern),
            replacements,
            lambda part, repl: concat_ws("", part, repl),
        ),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _permute_characters(value: Column, permute: Permutation) -> Column:
    """Permute letters and digits, preserving separators and case.

    Neither affects the permutation, so differently formatted versions of a value get matching pseudonyms.
    """
    pattern = f"[{''.join(ALPHABETS)}]"
    chars = _extract_matches(value, pattern)

    def get_alphabet(char: Column) -> Column:
        return coalesce(
            *(when(lit(alphabet).contains(char), alphabet) for alphabet in ALPHABETS)
        )

    def build_replacements(alphabets: Column) -> Column:
        indices = zip_with(
            chars, alphabets, lambda char, alphabet: position(char, alphabet) - 1
        )
        new_indices = permute(
            indices, transform(alphabets, lambda alphabet: length(alphabet))
        )
        return zip_with(
            alphabets,
            new_indices,
            lambda alphabet, index: substring(alphabet, index + 1, 1),
        )

    return replace_matches(
        value, pattern, let(transform(chars, get_alphabet), build_replacements)
    )


def _replace_numbers(value: Column, numbers: Column) -> Column:
    """Replace the digit groups in ``value`` with ``numbers``, zero-padding each to its original width."""
    digit_groups = _extract_matches(value, r"\d+")
    padded = zip_with(
        numbers,
        digit_groups,
        lambda new, old: lpad(new.cast("string"), length(old), "0"),
    )
    return replace_matches(value, r"\d+", padded)


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    tld = regexp_extract(value, r"\.[^.]+$", 0)
    return concat(
        _permute_characters(left(value, length(value) - length(tld)), permute), tld
    )


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    zone_prefix = regexp_extract(value, r"^\+\d", 0)
    return concat(
        zone_prefix,
        _permute_characters(substr(value, length(zone_prefix) + 1), permute),
    )


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    def add_luhn_digit(payload: Column) -> Column:
        digits = reverse(_extract_matches(payload, r"\d").cast("array<int>"))
        weighted_digits = transform(
            digits, lambda digit, index: digit * (2 - index % 2)
        )
        total = aggregate(
            weighted_digits,
            lit(0),
            lambda acc, x: acc + when(x > 9, x - 9).otherwise(x),
        )
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    payload = left(value, length(value) - 1)
    return when(
        add_luhn_digit(payload) == value,
        let(_permute_characters(payload, permute), add_luhn_digit),
    )


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    country_code = left(value, lit(2))
    bban = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        chars = _extract_matches(concat(bban, country_code, lit("00")), "[A-Z0-9]")
        numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97,
        )
        return concat(country_code, lpad((98 - remainder).cast("string"), 2, "0"), bban)

    return when(
        build_iban(bban) == value, let(_permute_characters(bban, permute), build_iban)
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(ranks: Column) -> Column:
        return _replace_numbers(
            value,
            array(
                ranks[0] + 1 + (ranks[0] >= 665).cast("int"), ranks[1] + 1, ranks[2] + 1
            ),
        )

    return when(is_valid, let(permute(ranks, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IPv4 address, keeping each octet within 0-9, 10-99 or 100-255 to preserve its width."""
    octets = split(value, r"\.").cast("array<int>")
    lower_bounds = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    ranks = permute(
        zip_with(octets, lower_bounds, lambda octet, low: octet - low), radices
    )
    new_octets = zip_with(ranks, lower_bounds, lambda rank, low: rank + low)
    return when(array_max(octets) <= 255, _replace_numbers(value, new_octets))


def with_token_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so it cannot match inside a longer word or decimal number. An ISO 8601 time may follow."""
    return rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{pattern})(?:(?=T\d\d:)|(?![A-Za-z0-9]|\.\d))"


def date_identifier_type(pattern: str, date_format: str) -> IdentifierType:
    """Create an identifier type for dates that match ``pattern`` and use the Spark datetime format ``date_format``."""

    def pseudonymize_date(value: Column, permute: Permutation) -> Column:
        parsed_date = try_to_date(value, date_format)
        offset = datediff(parsed_date, lit(FIRST_DAY))
        is_valid = (F.date_format(parsed_date, date_format) == value) & offset.between(
            0, DAY_RADIX**2 - 1
        )
        digits = permute(
            array((offset / DAY_RADIX).cast("int"), offset % DAY_RADIX),
            lit([DAY_RADIX] * 2),
        )
        new_offset = let(digits, lambda pair: pair[0] * DAY_RADIX + pair[1])
        return when(
            is_valid, F.date_format(date_add(lit(FIRST_DAY), new_offset), date_format)
        )

    return IdentifierType("date", with_token_boundaries(pattern), pseudonymize_date)


# Supported identifier formats. If two match at the same position, the one listed first takes precedence.
EMAIL_PATTERN = (
    r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
)
NORTH_AMERICAN_PHONE_PATTERN = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
INTERNATIONAL_PHONE_PATTERN = r"\+[1-9](?:[ .()-]{0,2}\d){7,14}"
CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
IBAN_PATTERN = (
    r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d{4}){2,6}(?: \d{1,3})?)"
)
IDENTIFIER_TYPES = (
    IdentifierType("email", EMAIL_PATTERN, _pseudonymize_email),
    IdentifierType(
        "phone",
        with_token_boundaries(
            f"{NORTH_AMERICAN_PHONE_PATTERN}|{INTERNATIONAL_PHONE_PATTERN}"
        ),
        _pseudonymize_phone,
    ),
    IdentifierType("card", with_token_boundaries(CARD_PATTERN), _pseudonymize_card),
    IdentifierType("iban", with_token_boundaries(IBAN_PATTERN), _pseudonymize_iban),
    IdentifierType(
        "social_security",
        with_token_boundaries(r"\d{3}-\d{2}-\d{4}"),
        _pseudonymize_ssn,
    ),
    IdentifierType(
        "ip_address",
        with_token_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    date_identifier_type(r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    date_identifier_type(r"\d{2}\.\d{2}\.\d{4}", "dd.MM.yyyy"),
    date_identifier_type(r"\d{2}/\d{2}/\d{4}", "MM/dd/yyyy"),
    date_identifier_type(MONTH + r" \d{1,2}, \d{4}", "MMMM d, yyyy"),
    date_identifier_type(r"\d{1,2} " + MONTH + r" \d{4}", "d MMMM yyyy"),
)

"""Tests that pseudonyms are valid, format-preserving, deterministic and reversible. All PII is synthetic."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import array, col, floor, lit

from dockmart.llm.jobs import DEMO_KEY, pseudonymized_documents
from dockmart.llm.pseudonyms import feistel, pseudonymize, depseudonymize
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, create_docs_df, generate_text
from tests.support import assert_rows

# Dummy key for tests only.
SECRET_KEY = "a key for the tests"


def passes_luhn(number: str) -> bool:
    digits = map(int, reversed(re.findall(r"\d", number)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def is_iban(number: str) -> bool:
    compact = number.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def is_social_security(number: str) -> bool:
    return bool(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", number))


def make_date_validator(date_format: str) -> Callable[[str], object]:
    return lambda text: datetime.strptime(text, date_format)


def shape(value: str) -> str:
    return re.sub(r"\d", "9", re.sub("[A-Z]", "A", re.sub("[a-zß-ÿ]", "a", value)))


VALID = {
    "4111111111111111": ("card", passes_luhn),
    "5500-0000-0000-0004": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "DE89370400440532013000": ("iban", is_iban),
    "GB82 WEST 1234 5698 7654 32": ("iban", is_iban),
    "219-09-9999": ("social_security", is_social_security),
    "192.0.2.255": ("ip_address", ipaddress.ip_address),
    "+1 (202) 555-0143": ("phone", lambda value: value.startswith("+1 (")),
    "202.555.0187": ("phone", bool),
    "+44 20 7946 0958": ("phone", lambda value: value.startswith("+4")),
    "Zoé.b-7@mail.example.com": ("email", lambda value: value.endswith(".com")),
    "2024-02-29": ("date", make_date_validator("%Y-%m-%d")),
    "31.12.1999": ("date", make_date_validator("%d.%m.%Y")),
    "07/04/1976": ("date", make_date_validator("%m/%d/%Y")),
}

NON_PII = [
    "4111111111111112",
    "3.4111111111111111",
    "x4111111111111111",
    "41111111111111110000000",
    "DE88370400440532013000",
    "666-12-3456",
    "219-00-9999",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "1850-01-01",
    "0000-00-00",
    "32.01.2020",
    "February 30, 2021",
    "Version 2.0, 12,345 copies @ 7 each",
]


def pseudonymize_texts(
    spark: SparkSession, texts: list[str], key: str = SECRET_KEY
) -> list[str]:
    result_df = pseudonymize(
        create_docs_df(spark, [Doc(*id_and_text) for id_and_text in enumerate(texts)]),
        key,
    )
    return [row.text for row in sorted(result_df.collect())]


def test_feistel_network_is_invertible_permutation(spark: SparkSession) -> None:
    number, radices = col("id"), lit([7, 10, 13])
    digits = array(number % 7, floor(number / 7) % 10, floor(number / 70))
    permuted_df = spark.range(910).select(
        digits.alias("old"), feistel(digits, radices, SECRET_KEY).alias("new")
    )
    rows = permuted_df.withColumn(
        "back", feistel(col("new"), radices, SECRET_KEY, undo=True)
    ).collect()
    assert sorted(row.new for row in rows) == sorted(row.old for row in rows)
    assert all(row.back == row.old for row in rows)
    assert sum(row.new == row.old for row in rows) < 8


def test_each_pii_type_gets_valid_format_preserving_pseudonym(
    spark: SparkSession,
) -> None:
    docs = [Doc(doc_id, f"see «{value}».") for doc_id, value in enumerate(VALID)]
    for row, (original, (pii_type, is_valid)) in zip(
        sorted(pseudonymize(create_docs_df(spark, docs), SECRET_KEY).collect()),
        VALID.items(),
    ):
        pseudonym = re.fullmatch(r"see «(.*)»\.", row.text)[1]
        assert (
            pseudonym != original
            and shape(pseudonym) == shape(original)
            and is_valid(pseudonym)
        )
        assert (row.n_replaced, row.kinds) == (1, [pii_type])


def test_values_failing_validation_are_unchanged(spark: SparkSession) -> None:
    assert pseudonymize_texts(spark, NON_PII) == NON_PII


def test_pseudonyms_are_consistent_across_documents_and_formats(
    spark: SparkSession,
) -> None:
    texts = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "202-555-0143",
        "ab@c.org",
        "AB@C.ORG",
    ]
    card, spaced_card, phone, local_phone, email, uppercase_email = pseudonymize_texts(
        spark, texts
    )
    assert card == spaced_card.replace(" ", "") and email.upper() == uppercase_email
    assert re.findall(r"\d+", phone)[1:] == local_phone.split("-")
    assert not {card, phone, email} & set(
        pseudonymize_texts(spark, texts, "another key")
    )

    date_formats = {
        "2021-03-04T10:30": "%Y-%m-%dT10:30",
        "04.03.2021": "%d.%m.%Y",
        "March 4, 2021": "%B %d, %Y",
        "4 March 2021": "%d %B %Y",
    }
    [parsed_date] = set(
        map(
            datetime.strptime,
            pseudonymize_texts(spark, list(date_formats)),
            date_formats.values(),
        )
    )
    assert parsed_date != datetime(2021, 3, 4)


def test_pseudonyms_are_independent_of_surrounding_text(spark: SparkSession) -> None:
    values = [*VALID, *NON_PII]
    *standalone, combined = pseudonymize_texts(
        spark, [*values, f"{generate_text(1, 50_000)} {', '.join(values)}"]
    )
    assert combined == f"{generate_text(1, 50_000)} {', '.join(standalone)}"


def test_pseudonyms_of_random_values_are_valid_unique_and_reversible(
    spark: SparkSession,
) -> None:
    randint = Random(3).randint
    cards = (str(randint(10**12, 10**19 - 1)) for _ in range(2000))
    validators = {card: passes_luhn for card in cards if passes_luhn(card)}
    for _ in range(200):
        validators[".".join(str(randint(0, 255)) for _ in range(4))] = (
            ipaddress.ip_address
        )
        validators[
            f"{randint(667, 899):03}-{randint(1, 99):02}-{randint(1, 9999):04}"
        ] = is_social_security
        validators[str(date(1900, 1, 1) + timedelta(randint(0, 72_899)))] = (
            date.fromisoformat
        )
    docs = [Doc(*id_and_text) for id_and_text in enumerate(validators)]
    pseudonymized_df = pseudonymize(create_docs_df(spark, docs), SECRET_KEY)
    pseudonyms = [row.text for row in sorted(pseudonymized_df.collect())]
    assert len(set(pseudonyms)) == len(validators) and all(
        is_valid(text) for text, is_valid in zip(pseudonyms, validators.values())
    )
    assert_rows(
        depseudonymize(pseudonymized_df, SECRET_KEY),
        "doc_id text",
        *(doc[:2] for doc in docs),
    )


def test_edge_case_rows_are_unchanged(spark: SparkSession) -> None:
    docs = [
        *EDGE_CASE_DOCS,
        Doc(8, "1" * 100_000),
        Doc(9, "a." * 100_000 + "@"),
        Doc(10, "a@" + "b." * 100_000),
    ]
    assert_rows(
        pseudonymize(create_docs_df(spark, docs), SECRET_KEY),
        "doc_id text n_replaced",
        *((*doc[:2], 0) for doc in docs),
    )
    assert pseudonymize(create_docs_df(spark, []), SECRET_KEY).isEmpty()


def test_empty_key_is_rejected(spark: SparkSession) -> None:
    with pytest.raises(ValueError, match="key"):
        pseudonymize(create_docs_df(spark, []), "")


def test_job_replaces_all_pii_and_preserves_other_text(
    spark: SparkSession,
    sample: str,
    sample_docs: list[Doc],
    capsys: pytest.CaptureFixture,
) -> None:
    pseudonymized_df = pseudonymized_documents(spark, sample)
    pii_pattern = re.compile(
        r"\S+@\S+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    for row, doc in zip(sorted(pseudonymized_df.collect()), sample_docs, strict=True):
        pii_values = [
            value
            for value in pii_pattern.findall(doc.text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", doc.text)
    assert_rows(
        depseudonymize(pseudonymized_df, DEMO_KEY),
        "doc_id text",
        *(doc[:2] for doc in sample_docs),
    )

    pseudonymized_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)

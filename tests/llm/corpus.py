"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockmart.llm.vocabulary import Vocabulary, load_tokenizer
from dockmart.statements import load_statement
from tests.support import assert_same_rows

SYLLABLES = [
    "ba",
    "ko",
    "mi",
    "te",
    "ru",
    "sa",
    "len",
    "or",
    "pu",
    "di",
    "gan",
    "el",
    "vo",
    "ni",
    "ta",
    "is",
]

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = [
    "row",
    "row_key",
    "key",
    "kept",
    "size",
    "shard",
    "bucket",
    "n_words",
    "ids",
    "rate",
    "node",
    "a.b",
]

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(
    seed: int, n_words: int = 120, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate random words, twelve per line. Texts from different seeds share only individual words."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


EDGE_CASE_DOCS = [
    Doc(1, generate_text(1)),
    Doc(1, generate_text(1)),
    Doc(2, generate_text(2), lang=None),
    Doc(2, generate_text(3), source=None),
    Doc(None, generate_text(4)),
    Doc(None, generate_text(2)),
    Doc(None, None, None, None),
    Doc(3, None),
    Doc(4, ""),
    Doc(5, " \t\r\n\x0b\x0c "),
    Doc(6, "one"),
    Doc(
        -(2**63),
        "Ünḯcöde 漢字 😀 joined \x00 ΟΔΟΣ it's <|endoftext|> 'll ́x y\x1c\x85z",
    ),
    Doc(2**63 - 1, generate_text(5, 60_000)),
    Doc(7, "x" * 5000),
]


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``docs`` with an extra column for each name in :data:`COLLIDING_COLUMNS`."""
    df = spark.createDataFrame(
        pa.Table.from_pylist([doc._asdict() for doc in docs], _SCHEMA)
    )
    return df.repartition(num_partitions).withColumns(
        {name: lit(f"my {name}") for name in COLLIDING_COLUMNS}
    )


def collect_docs(df: DataFrame) -> Counter[Doc]:
    """Collect a filter's output documents, asserting that the column list and pass-through values are unchanged."""
    assert df.columns == [*Doc._fields, *COLLIDING_COLUMNS]
    rows = df.collect()
    assert all(row[name] == f"my {name}" for row in rows for name in COLLIDING_COLUMNS)
    return Counter(Doc(*row[: len(Doc._fields)]) for row in rows)


def assert_equals_statement(df: DataFrame, name: str, folder: str) -> None:
    """Assert that ``df`` has the same columns and rows as SQL statement ``name`` run on the documents in ``folder``."""
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(load_statement(name))
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(vocabulary: Vocabulary, text: str | None) -> list[int]:
    """Return the expected token IDs by encoding the full text in one call and appending the end token."""
    return [
        *load_tokenizer(vocabulary.path)
        .encode(text or "", add_special_tokens=False)
        .ids,
        vocabulary.end_id,
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Decode the token IDs that an operator packed as little-endian uint32 values."""
    return np.frombuffer(packed_ids, "<u4").tolist()

"""Tests for round-tripping token IDs through seekable files and for random access to individual documents."""

from __future__ import annotations

import zlib
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import SparkSession

from dockmart.llm.frames import DamagedFile, FrameReader, FrameWriter
from dockmart.llm.jobs import token_frames
from dockmart.llm.token_store import TokenStore
from dockmart.llm.vocabulary import Vocabulary, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\t", "\x85", " ", "'s", "'", "Σ", "́", "e", "^", "<|endoftext|>", "İ"]
)


def serialize_documents(*documents: tuple[int | None, list[int]]) -> bytes:
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, np.dtype("<u2"), level=3)
    for doc_id, ids in documents:
        writer.add(doc_id, np.array(ids, "<u2").tobytes())
    writer.finish()
    return sink.getvalue().to_pybytes()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    vocabulary: Vocabulary, texts: list[str]
) -> None:
    encoded = [
        np.frombuffer(ids, vocabulary.dtype).tolist()
        for ids in vocabulary.encode(pa.array(texts)).to_pylist()
    ]
    assert encoded == [reference_token_ids(vocabulary, text) for text in texts]


def test_word_cache_eviction_does_not_change_ids(
    vocabulary: Vocabulary, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr("dockmart.llm.vocabulary.REMEMBERED_WORDS", 10)
    for seed in range(3):
        texts = pa.array([generate_text(seed), "y" * 100])
        assert vocabulary.encode(texts) == replace(vocabulary, by_word=False).encode(
            texts
        )


def test_standard_zstd_decoder_reads_raw_token_ids() -> None:
    content = serialize_documents((None, [9]), (1, [1, 2, 3]), (5, [4] * 1000))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [9, 1, 2, 3] + [4] * 1000
    assert content[-9:] == bytes([4, 0, 0, 0, 0x80, 0xB1, 0xEA, 0x92, 0x8F])


def test_corrupt_frame_is_detected_and_other_frames_stay_readable() -> None:
    # Corrupt the frame so that it still decompresses but yields different token IDs.
    content = serialize_documents((1, [0x1111]), (2, [0x2222]), (3, [0x3333])).replace(
        b"\x22\x22", b"\x22\x23", 1
    )
    reader = FrameReader(pa.BufferReader(content))
    assert list(reader.read(np.array([1, 3]))) == [
        [(1, 0, b"\x11\x11")],
        [(3, 2, b"\x33\x33")],
    ]
    with pytest.raises(DamagedFile, match="frame 1 does not match"):
        list(reader.read())


@pytest.mark.parametrize("length", [0, 5, -1])
def test_truncated_file_is_rejected(length: int) -> None:
    with pytest.raises(DamagedFile, match="seek table"):
        FrameReader(pa.BufferReader(serialize_documents((1, [1, 2]))[:length]))


@pytest.mark.parametrize("kind", ["by word", "whole texts and wide ids"])
def test_edge_case_rows_round_trip_in_order(
    spark: SparkSession, vocabulary: Vocabulary, tmp_path: Path, kind: str
) -> None:
    if kind != "by word":
        vocabulary = Vocabulary(tokenizer_file("byte_bpe_50k.json"), end_id=100_000)
    store = TokenStore(spark, str(tmp_path / "my störe"))
    store.write(create_docs_df(spark, EDGE_CASE_DOCS), vocabulary, file_tokens=300)

    sorted_docs = sorted(
        EDGE_CASE_DOCS,
        key=lambda doc: (doc.doc_id is not None, doc.doc_id or 0, doc.text or ""),
    )
    ids = [reference_token_ids(vocabulary, doc.text) for doc in sorted_docs]
    expected = list(
        zip(
            (doc.doc_id for doc in sorted_docs),
            accumulate(map(len, ids), initial=0),
            ids,
        )
    )
    assert [
        (row.doc_id, row.start, unpack_token_ids(row.ids))
        for row in store.read().orderBy("start").collect()
    ] == expected
    assert store.files().count() > 3

    fetched_df = store.fetch(
        create_docs_df(
            spark, [Doc(doc_id, None) for doc_id in (2, 2, 6, -(2**63), 99, None)]
        )
    )
    actual = sorted(
        (row.doc_id, row.start, unpack_token_ids(row.ids))
        for row in fetched_df.collect()
    )
    assert actual == [
        document for document in expected if document[0] in (2, 6, -(2**63))
    ]


def test_reads_only_listed_files_and_requested_frames(
    spark: SparkSession, vocabulary: Vocabulary, tmp_path: Path
) -> None:
    docs_df = create_docs_df(
        spark, [Doc(doc_id, generate_text(doc_id)) for doc_id in range(5)]
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(docs_df, vocabulary)
    [file] = (tmp_path / "frames").iterdir()
    file.with_name("00000000-000000-lost.zst").write_bytes(b"what a lost executor left")
    assert store.read().count() == 5

    # Corrupt the start of the first frame.
    file.write_bytes(b"????" + file.read_bytes()[4:])
    assert store.fetch(docs_df.filter("doc_id > 0")).count() == 4
    with pytest.raises(PythonException, match="DamagedFile"):
        store.read().count()


def test_empty_store_returns_no_rows_and_rejects_overwrite(
    spark: SparkSession, vocabulary: Vocabulary, tmp_path: Path
) -> None:
    store = TokenStore(spark, str(tmp_path))
    store.write(create_docs_df(spark, []), vocabulary)
    assert (
        store.read().isEmpty()
        and store.fetch(create_docs_df(spark, EDGE_CASE_DOCS)).isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(create_docs_df(spark, EDGE_CASE_DOCS), vocabulary)


def test_job_checksums_match_reference_encoding(
    spark: SparkSession, sample: str, sample_docs: list[Doc], vocabulary: Vocabulary
) -> None:
    ids = [
        np.array(reference_token_ids(vocabulary, doc.text), "<u4")
        for doc in sample_docs
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc.doc_id, offset, len(tokens), zlib.crc32(tokens))
        for doc, offset, tokens in zip(sample_docs, offsets, ids)
    ]
    assert sorted(map(tuple, token_frames(spark, sample).collect())) == expected

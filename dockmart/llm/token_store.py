"""File storage for a tokenized corpus, with random access to individual documents.

A store is a directory containing data files in ``frames/`` (see :mod:`dockmart.llm.frames`) and a Parquet table
in ``manifest/`` with one row per file. Each task attempt writes its own files, and Spark commits the manifest
rows of only one attempt, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dockmart.llm.columns import document_id, text_or_empty
from dockmart.llm.frames import FrameReader, FrameWriter
from dockmart.llm.tasks import Columns, as_columns, map_partitions
from dockmart.llm.vocabulary import Vocabulary, widened
from dockmart.storage.files import resolve_hadoop_path

_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, ids binary"


class TokenStore:
    """A token store rooted at ``folder``, which must be accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/frames")
        self._spark = spark
        self._manifest = f"{folder}/manifest"
        self._frames = (
            fs.makeQualified(hadoop_path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        *,
        file_tokens: int = 2**27,
        level: int = 3,
    ) -> None:
        """Tokenize each text in full and write the token ids in ascending ``doc_id`` order. The store must be new.

        A null or empty text encodes to just the end-of-document token. Null ids sort first. Rows with duplicate
        ids are all stored, ordered by text. Empty input produces no data files. A file rolls over once it
        reaches ``file_tokens`` tokens; a document is never split across frames.
        """
        partitioned_df = docs.select(document_id(), text_or_empty()).repartitionByRange(
            "doc_id"
        )
        write = partial(
            _write_files,
            folder=self._frames,
            vocabulary=vocabulary,
            limit=file_tokens,
            level=level,
        )
        map_partitions(
            partitioned_df.sortWithinPartitions("doc_id", "text"),
            write,
            _MANIFEST_SCHEMA,
        ).write.parquet(self._manifest)

    def files(self) -> DataFrame:
        """Return one row per ``file``, with its document id range, ``n_tokens`` and global token offset ``start``."""
        running_total = F.sum("n_tokens").over(Window.orderBy("file"))
        manifest = self._spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest)
        return manifest.withColumn("start", running_total - col("n_tokens"))

    def read(self) -> DataFrame:
        """Read each document's ``doc_id``, global token offset ``start`` and token ``ids``, verifying checksums.

        The ids are packed as little-endian unsigned 32-bit integers.
        """
        files, folder = self.files(), self._frames

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield from _read_file(folder, entry)

        return map_partitions(
            files.repartition(max(files.count(), 1)), read_files, _DOCUMENTS_SCHEMA
        )

    def fetch(self, doc_ids_df: DataFrame) -> DataFrame:
        """Like :meth:`read`, but only for each ``doc_id`` in ``doc_ids_df``. Unknown and null ids are skipped.

        Only the requested documents are decompressed. The manifest is broadcast, at about 100 bytes per file.
        """
        folder = self._frames
        manifest_broadcast = self._spark.sparkContext.broadcast(
            self.files().dropna().toArrow()
        )

        def fetch_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            files = manifest_broadcast.value
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                starts = np.searchsorted(
                    doc_ids, files["first_doc_id"].to_numpy(), "left"
                )
                ends = np.searchsorted(
                    doc_ids, files["last_doc_id"].to_numpy(), "right"
                )
                for entry in files.filter(starts < ends).to_pylist():
                    yield from _read_file(folder, entry, doc_ids)

        doc_ids = (
            doc_ids_df.select(document_id())
            .dropna()
            .repartitionByRange("doc_id")
            .distinct()
        )
        return map_partitions(
            doc_ids.sortWithinPartitions("doc_id"), fetch_documents, _DOCUMENTS_SCHEMA
        )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    limit: int,
    level: int,
) -> Iterator[Columns]:
    """Write one partition and yield a manifest row per file. File names sort globally in document order."""
    fs, path = FileSystem.from_uri(folder)
    partition_id = TaskContext.get().partitionId()
    dtype = vocabulary.dtype
    documents = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"]).to_pylist())
        for batch in batches
    )
    for file_index, first_document in enumerate(documents):
        file_name = f"{partition_id:08d}-{file_index:06d}-{uuid4().hex}.zst"
        first_id, n_tokens = None, 0
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=2**20
        ) as stream:
            writer = FrameWriter(stream, dtype, level)
            for doc_id, ids in chain([first_document], documents):
                writer.add(doc_id, ids)
                first_id = doc_id if first_id is None else first_id
                n_tokens += len(ids) // dtype.itemsize
                if n_tokens >= limit:
                    break
            writer.finish()
        yield {
            "file": [file_name],
            "first_doc_id": [first_id],
            "last_doc_id": [doc_id],
            "n_tokens": [n_tokens],
        }


def _read_file(
    folder: str, entry: dict, doc_ids: np.ndarray | None = None
) -> Iterator[Columns]:
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_file(f"{path}/{entry['file']}") as input_file:
        reader = FrameReader(input_file)
        for batch in reader.read(doc_ids):
            records = (
                (doc_id, entry["start"] + start, widened(ids, reader.dtype))
                for doc_id, start, ids in batch
            )
            yield as_columns(records, ["doc_id", "start", "ids"])

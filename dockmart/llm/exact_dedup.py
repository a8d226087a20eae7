"""Exact deduplication with cuckoo filters, within a batch of documents and against all earlier batches.

Digests are hash-partitioned into buckets, each with its own filter. A filter miss guarantees that the digest is
new, so no text comparison is needed. Only hits are verified, by comparing their full text with the other hits
and with the indexed content in their buckets.

Texts must match exactly; null is treated as an empty string.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    sha2,
    when,
    xxhash64,
)

from dockmart.llm.columns import document_id, row_struct, text_or_empty
from dockmart.llm.cuckoo import CuckooFilter
from dockmart.llm.tasks import Columns, map_batches, map_groups
from dockmart.operators.joins import lookup_join
from dockmart.operators.ranking import first_per_key
from dockmart.operators.reshape import union_by_name
from dockmart.session import get_shuffle_partitions
from dockmart.storage.files import Folder
from dockmart.storage.workspace import materialize

_DEDUP_KEY = ["key", "text"]
_SCHEMAS = {
    "filters": "bucket int, fingerprints binary",
    "content": "key long, text_sha256 string, text string, doc_id long, change int, bucket int",
    "deleted": "text_sha256 string, deleted_in int",
}

# Number of keys to probe against a filter at a time.
_BATCH_SIZE = 2**16


class DigestIndex:
    """A persistent deduplication index stored in ``folder``. An unused folder is treated as an empty index.

    The number of ``buckets`` is fixed by the first commit. A task loads one bucket's digests into memory, so
    allow one bucket per few million documents; the default is four per shuffle partition.

    Each insert or delete writes its texts or digests and the updated filters, then commits by adding a change log
    entry. A failure before the commit leaves the index unchanged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._notes = Folder(spark, f"{folder}/changes")
        self._changes: list[dict] = []
        while self._notes.has(self._next_note()):
            self._changes.append(json.loads(self._notes.read_text(self._next_note())))
        self.buckets = (
            self._changes[0]["buckets"]
            if self._changes
            else buckets or 4 * get_shuffle_partitions(spark)
        )

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, canonical ``keep_id``, ``group_size``, ``kept`` flag and ``text_sha256``.

        Among duplicates, an indexed document takes precedence and counts toward the group size. Otherwise the
        largest id is kept, with nulls ranked lowest. At most one of several identical rows is kept. Texts are
        compared in full regardless of length. Empty input produces empty output. The index is not modified.
        """
        hashed_df = _with_digest(docs).drop("row")
        is_hit = col("hit")
        candidate_keys = self._suspects(hashed_df)
        flagged_df = _join_candidates(
            hashed_df, candidate_keys.withColumn("hit", lit(True)), "left"
        )
        screened_df = materialize(
            flagged_df.withColumn("text", when(is_hit, col("text"))), "screened-digests"
        )
        hits_df = screened_df.filter(is_hit)
        candidates_df = self._with_stored(hits_df, candidate_keys)
        groups_df = candidates_df.groupBy(*_DEDUP_KEY).agg(
            bool_or("stored").alias("known"),
            F.max(when(col("stored"), col("doc_id"))).alias("stored_id"),
            F.max("doc_id").alias("largest_id"),
            count("*").alias("group_size"),
        )
        keep_id = when(col("known"), col("stored_id")).otherwise(col("largest_id"))
        is_first = (
            row_number().over(
                Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id")
            )
            == 1
        )
        is_kept = ~col("known") & keep_id.eqNullSafe(col("doc_id")) & is_first
        verified_df = lookup_join(hits_df, groups_df, _DEDUP_KEY, "inner").withColumns(
            {"keep_id": keep_id, "kept": is_kept}
        )
        unique_df = screened_df.filter(is_hit.isNull()).withColumns(
            {
                "keep_id": col("doc_id"),
                "group_size": lit(1).cast("long"),
                "kept": lit(True),
            }
        )
        return union_by_name([verified_df, unique_df]).select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` using the rules of :meth:`verdicts`, preserving all columns."""
        hashed_df = _with_digest(docs)
        candidate_keys = self._suspects(hashed_df)
        # Select the same two columns for hits and misses so that they reuse one shuffle.
        keyed_df = hashed_df.select("key", "row")
        hits_df = _with_digest(
            _join_candidates(keyed_df, candidate_keys, "left_semi").select("row.*")
        )
        candidates_df = self._with_stored(hits_df, candidate_keys)
        deduped_df = first_per_key(
            candidates_df, _DEDUP_KEY, [desc("stored"), desc("doc_id")]
        ).filter(~col("stored"))
        return union_by_name(
            [
                deduped_df.select("row"),
                _join_candidates(keyed_df, candidate_keys, "left_anti").select("row"),
            ]
        ).select("row.*")

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert texts that are not already indexed and return their ``doc_id`` and ``text_sha256``."""
        path = self._new_path()
        new_df = _with_digest(
            self.keep(docs.select(document_id(), text_or_empty()))
        ).drop("row")
        bucketed_df = (
            self._bucketed(new_df)
            .withColumn("change", lit(len(self._changes)))
            .repartition("bucket")
        )
        bucketed_df.sortWithinPartitions("bucket", "key").write.parquet(
            f"{path}/content", partitionBy="bucket"
        )
        inserted_df = self._read(path, "content")
        updated_filters = materialize(
            self._update_filters(inserted_df, _insert_keys), "filters"
        )
        has_overflowed = _bucket_predicate(
            updated_filters.filter(col("fingerprints").isNull())
        )
        stored_keys = (
            union_by_name([self.entries(), inserted_df])
            .filter(has_overflowed)
            .select("bucket", "key")
        )
        resized_filters = map_groups(
            stored_keys, ["bucket"], _rebuild_filter, _SCHEMAS["filters"]
        )
        self._commit(
            path,
            "content",
            union_by_name([updated_filters.filter(~has_overflowed), resized_filters]),
        )
        return inserted_df.select("doc_id", "text_sha256")

    def delete(self, digests: DataFrame) -> None:
        """Delete each ``text_sha256`` in ``digests`` so its text is treated as new. Unknown digests are ignored.

        This is a soft delete: the texts remain in the data files of the commit that inserted them.
        """
        path = self._new_path()
        matched_df = self.entries().join(
            digests.select("text_sha256"), "text_sha256", "left_semi"
        )
        matched_df.select(
            "text_sha256", lit(len(self._changes)).alias("deleted_in")
        ).write.parquet(f"{path}/deleted")
        deleted_keys = self._bucketed(_keyed(self._read(path, "deleted")))
        self._commit(path, "deleted", self._update_filters(deleted_keys, _delete_keys))

    def entries(self) -> DataFrame:
        """Return the non-deleted texts with their ``doc_id``, ``text_sha256`` and ``bucket``."""
        tombstones = self._all("deleted").withColumnRenamed("text_sha256", "digest")
        is_deleted = (col("text_sha256") == col("digest")) & (
            col("change") < col("deleted_in")
        )
        return self._all("content").join(tombstones, is_deleted, "left_anti")

    def filters(self) -> DataFrame:
        """Return the current ``fingerprints`` of each ``bucket`` that has ever contained a text."""
        if not self._changes:
            return self._none("filters")
        return self._read(f"{self._folder}/{self._changes[-1]['name']}", "filters")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod("key", lit(self.buckets)).cast("int"))

    def _suspects(self, df: DataFrame) -> DataFrame:
        """Return the keys that hit a filter. A map-side combine shuffles hot keys once per batch, not once per row."""
        combined_keys = self._bucketed(
            map_batches(df.select("key"), _combine_keys, "key long, repeated boolean")
        )
        candidate_keys = map_groups(
            union_by_name([combined_keys, self.filters()]),
            ["bucket"],
            _probe_keys,
            "key long",
        )
        return materialize(candidate_keys.hint("rebalance"), "suspect-keys")

    def _with_stored(self, hits_df: DataFrame, candidate_keys: DataFrame) -> DataFrame:
        """Union ``hits_df`` with potentially matching ``stored`` texts. Buckets without a hit are pruned."""
        hits_df = hits_df.withColumn("stored", lit(False))
        if not self._changes:
            return hits_df
        stored_df = _join_candidates(
            self.entries().filter(_bucket_predicate(self._bucketed(candidate_keys))),
            candidate_keys,
            "left_semi",
        )
        return union_by_name([hits_df, stored_df.withColumn("stored", lit(True))])

    def _update_filters(
        self, keys: DataFrame, update_fn: Callable[[pa.Table], Columns]
    ) -> DataFrame:
        keys_and_filters = union_by_name([keys.select("bucket", "key"), self.filters()])
        return map_groups(keys_and_filters, ["bucket"], update_fn, _SCHEMAS["filters"])

    def _all(self, kind: str) -> DataFrame:
        names = [change["name"] for change in self._changes if change["kind"] == kind]
        return union_by_name(
            [
                self._none(kind),
                *(self._read(f"{self._folder}/{name}", kind) for name in names),
            ]
        )

    def _none(self, kind: str) -> DataFrame:
        return self._spark.createDataFrame([], _SCHEMAS[kind]).limit(0)

    def _read(self, path: str, kind: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[kind]).parquet(f"{path}/{kind}")

    def _new_path(self) -> str:
        return f"{self._folder}/{uuid4().hex}"

    def _next_note(self) -> str:
        return f"{len(self._changes)}.json"

    def _commit(self, path: str, kind: str, filters: DataFrame) -> None:
        filters.write.parquet(f"{path}/filters")
        change = {
            "name": path.rpartition("/")[2],
            "kind": kind,
            "buckets": self.buckets,
        }
        self._notes.create_text(self._next_note(), json.dumps(change))
        self._changes.append(change)


def _with_digest(docs: DataFrame) -> DataFrame:
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return _keyed(docs.select(document_id(), text_or_empty(), digest, row_struct()))


def _keyed(df: DataFrame) -> DataFrame:
    """Add ``key``, the 64-bit hash of the digest used for filter lookups."""
    return df.withColumn("key", xxhash64("text_sha256"))


def _join_candidates(df: DataFrame, candidate_keys: DataFrame, how: str) -> DataFrame:
    """Use a shuffle hash join to avoid sorting texts. Candidate keys grow with the corpus, so never broadcast them."""
    return lookup_join(df, candidate_keys.hint("shuffle_hash"), ["key"], how)


def _bucket_predicate(df: DataFrame) -> Column:
    return col("bucket").isin(
        [row.bucket for row in df.select("bucket").distinct().collect()]
    )


def _combine_keys(batch: pa.RecordBatch) -> Columns:
    keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
    return {"key": keys, "repeated": counts > 1}


def _load_filter(bucket: pa.Table) -> CuckooFilter:
    return CuckooFilter(*bucket["fingerprints"].drop_null().to_pylist())


def _bucket_keys(bucket: pa.Table) -> np.ndarray:
    return bucket["key"].drop_null().to_numpy()


def _probe_keys(bucket: pa.Table) -> Columns:
    """Probe each key against the stored filter and a temporary filter built incrementally from the misses."""
    keys, seen = _bucket_keys(bucket), CuckooFilter()
    is_miss = np.zeros(len(keys), bool)
    for start in range(0, len(keys), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        is_miss[batch] = ~seen.hits(keys[batch])
        if not seen.insert(keys[batch][is_miss[batch]]):
            seen = seen.resized(keys[is_miss])
    is_hit = (
        ~is_miss
        | bucket["repeated"].drop_null().to_numpy()
        | _load_filter(bucket).contains(keys)
    )
    return {"key": np.unique(keys[is_hit])}


def _to_filter_row(bucket: pa.Table, fingerprints: bytes | None) -> Columns:
    return {"bucket": bucket["bucket"][:1], "fingerprints": [fingerprints]}


def _insert_keys(bucket: pa.Table) -> Columns:
    """Insert the bucket's keys and return the updated filter row, with null ``fingerprints`` on overflow."""
    cuckoo_filter = _load_filter(bucket)
    return _to_filter_row(
        bucket,
        (
            cuckoo_filter.to_bytes()
            if cuckoo_filter.insert(_bucket_keys(bucket))
            else None
        ),
    )


def _delete_keys(bucket: pa.Table) -> Columns:
    cuckoo_filter = _load_filter(bucket)
    cuckoo_filter.delete(_bucket_keys(bucket))
    return _to_filter_row(bucket, cuckoo_filter.to_bytes())


def _rebuild_filter(bucket: pa.Table) -> Columns:
    return _to_filter_row(
        bucket, CuckooFilter().resized(_bucket_keys(bucket)).to_bytes()
    )

"""Jobs that run the operators with their production settings on a directory of Parquet tables.

Where an operator's output is large, its job returns a per-document digest of that output.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring,
    transform,
)

from dockmart.llm.chat_template import ChatTemplate
from dockmart.llm.chat_trees import build_prefix_trees, decode_conversations
from dockmart.llm.exact_dedup import DigestIndex
from dockmart.llm.mixing import Mix, document_sizes
from dockmart.llm.near_dedup import NearDeduplicator
from dockmart.llm.packing import pack_by_retrieval
from dockmart.llm.pseudonyms import pseudonymize
from dockmart.llm.quality_model import (
    document_statistics,
    fit_quality_model,
    quality_scores,
)
from dockmart.llm.quality_rules import QualityRules
from dockmart.llm.sharding import assign_shards
from dockmart.llm.token_store import TokenStore
from dockmart.llm.vocabulary import Vocabulary, tokenizer_file
from dockmart.storage.workspace import materialize, new_working_path

DOCUMENT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)

# This key is public. Pass your own secret key for any data that is shared externally.
DEMO_KEY = "trial key, not a secret"

_ID_BYTES = 4


def read_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def load_document_vocabulary(tokenizers: str | None = None) -> Vocabulary:
    """Load the document vocabulary from the ``tokenizers`` directory."""
    return Vocabulary(
        tokenizer_file(DOCUMENT_TOKENIZER, tokenizers), END_ID, by_word=True
    )


def token_frames(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read them back and return each one's offset, length and checksum."""
    store = TokenStore(spark, target or new_working_path(spark, "token-store"))
    store.write(read_table(spark, source), load_document_vocabulary(tokenizers))
    n_tokens = (length("ids") / _ID_BYTES).cast("long").alias("n_tokens")
    return store.read().select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def adaptive_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results_df = QualityRules().verdicts(read_table(spark, source))
    return results_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        concat_ws(",", "failed_rules").alias("reasons"),
    )


def pseudonymized_documents(
    spark: SparkSession, source: str, *, key: str = DEMO_KEY
) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    return pseudonymize(read_table(spark, source), key).withColumn(
        "kinds", concat_ws(",", "kinds")
    )


def packed_pieces(docs_df: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with the checksum of its packed token ids."""
    sequences_df = pack_by_retrieval(docs_df, load_document_vocabulary(tokenizers))

    def add_checksum(piece: Column) -> Column:
        token_ids = substring(
            "ids", piece["offset"] * _ID_BYTES + 1, piece["length"] * _ID_BYTES
        )
        return piece.withField("ids_crc32", crc32(token_ids))

    pieces_df = sequences_df.select(
        "sequence_id", inline(transform("pieces", add_checksum))
    )
    return pieces_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def retrieval_packing(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents with their lexical neighbours into 4096-token sequences and return the pieces."""
    return packed_pieces(read_table(spark, source), tokenizers)


def boosted_quality_scores(
    spark: SparkSession, source: str, *, threshold: float = 0.3
) -> DataFrame:
    """Train a quality model on the labels, holding out 20% for validation, and score all documents."""
    is_holdout = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    features_df = document_statistics(read_table(spark, source))
    model = fit_quality_model(
        features_df, read_table(spark, source, "labels").filter(~is_holdout)
    )
    prediction = (col("score") >= threshold).cast("int").alias("predicted")
    return quality_scores(features_df, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", prediction
    )


def conversation_digests(
    conversations_df: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Write conversations as prefix trees, read them back and return digests of each one's turns and loss text."""
    template = ChatTemplate(tokenizer_file(CHAT_TOKENIZER, tokenizers))
    trees_df = materialize(build_prefix_trees(conversations_df, template), "chat-trees")
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return decode_conversations(trees_df, template).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", serialized_turns), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def chat_digests(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip all conversations through prefix trees and return digests of each one's turns and loss text."""
    return conversation_digests(read_table(spark, source, "conversations"), tokenizers)


def exact_duplicates(
    spark: SparkSession, source: str, *, index: str | None = None
) -> DataFrame:
    """Return which exact duplicate is kept for each document, including those in the digest ``index`` if given."""
    return DigestIndex(
        spark, index or new_working_path(spark, "digest-index")
    ).verdicts(read_table(spark, source))


def shuffled_shards(
    spark: SparkSession, source: str, *, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text.

    The ``law`` column records that shards are balanced by row count. Adding a shard reassigns all documents, so
    ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, source), shards, seed).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def plan_weighted_mix(sizes_df: DataFrame) -> Mix:
    """Plan a corpus-sized mix, assigning :data:`SOURCE_WEIGHTS` round-robin by source name, nulls last."""
    source_rows = sizes_df.select("source").distinct().collect()
    source_names = sorted(
        (row.source for row in source_rows), key=lambda name: (name is None, name)
    )
    return Mix().fit(sizes_df, dict(zip(source_names, cycle(SOURCE_WEIGHTS))))


def balanced_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    sizes_df = document_sizes(read_table(spark, source))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return (
        plan_weighted_mix(sizes_df)
        .copies(sizes_df)
        .select(
            "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
        )
    )


def near_duplicates(
    spark: SparkSession, source: str, *, similarity: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return NearDeduplicator(similarity).classes(read_table(spark, source))


JOBS = {
    job.__name__: job
    for job in (
        adaptive_quality_rules,
        boosted_quality_scores,
        pseudonymized_documents,
        exact_duplicates,
        near_duplicates,
        balanced_mix,
        retrieval_packing,
        shuffled_shards,
        token_frames,
        chat_digests,
    )
}

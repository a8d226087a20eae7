"""Build training sequences from raw documents: quality filtering, exact and near deduplication, mixing, packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, including extra ones. Null text is treated as empty, and a null id, language or
source is allowed. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockmart.llm.exact_dedup import DigestIndex
from dockmart.llm.jobs import packed_pieces, read_table, plan_weighted_mix
from dockmart.llm.mixing import document_sizes
from dockmart.llm.near_dedup import NearDeduplicator
from dockmart.llm.quality_rules import QualityRules
from dockmart.storage.workspace import materialize, new_working_path, staging


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules for their language and source. Duplicate rows get the same outcome."""
    return QualityRules().keep(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id."""
    return DigestIndex(spark, new_working_path(spark, "digest-index")).keep(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster."""
    return NearDeduplicator().keep(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows are exact copies, including the id."""
    return plan_weighted_mix(document_sizes(docs)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4096-token sequences. Return one row per document piece."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, (_, last_stage) = STAGES
    with staging(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), "packed-corpus")

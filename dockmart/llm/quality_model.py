"""Document quality scoring with boosted trees that use only text statistics as features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from dockmart.llm.arrays import split_words
from dockmart.llm.boosted_trees import BoostingParams, Forest
from dockmart.llm.columns import document_id, text_or_empty
from dockmart.llm.tasks import Columns, map_batches
from dockmart.operators.joins import lookup_join
from dockmart.storage.workspace import materialize

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "small_letters": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "non_ascii": bytes(range(128, 256)),
}
_WORD_STATISTICS = [
    "n_words",
    "word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "stutters",
    "distinct_pairs",
]
_LINE_STATISTICS = ["line_length", "distinct_lines"]
STATISTICS = [*BYTE_CLASSES, *_WORD_STATISTICS, *_LINE_STATISTICS]

_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in class_bytes for byte in range(256)]
        for class_bytes in BYTE_CLASSES.values()
    ],
    np.int64,
)


def document_statistics(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and a ``statistics`` array with the :data:`STATISTICS` of its full text.

    The result is materialized to shared storage so that training and scoring read the texts only once. Null or
    empty texts get all zeros. Null ids and duplicate rows are preserved. Empty input gives empty output.
    """
    features_df = map_batches(
        docs_df.select(document_id(), text_or_empty()),
        _compute_batch_statistics,
        "doc_id long, statistics array<float>",
    )
    return materialize(features_df, "document-statistics")


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_rows: int = 100_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict the binary ``quality`` label (0 or 1) in ``labels_df``.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of their id. Null labels and labels
    with no matching document are ignored. Duplicate labels count once, and conflicting labels are averaged.
    With no labels, the model scores every text 0.5.
    """
    mean_labels_df = (
        labels_df.dropna(subset=["doc_id", "quality"])
        .groupBy(document_id())
        .agg(avg("quality").alias("label"))
    )
    labelled_df = lookup_join(
        features_df, mean_labels_df.hint("shuffle_hash"), ["doc_id"], "inner"
    )
    # Downsample first so that each task does not send max_rows rows to the final top-k selection.
    uniform_hash = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    candidates_df = labelled_df.filter(
        uniform_hash * labelled_df.count() < 2 * max_rows
    )
    sample = (
        candidates_df.orderBy(uniform_hash, "statistics")
        .limit(max_rows)
        .select("statistics", "label")
        .toArrow()
    )
    return boosting.fit(
        _to_feature_matrix(sample["statistics"].combine_chunks()),
        sample["label"].to_numpy(),
    )


def quality_scores(features_df: DataFrame, model: Forest) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability that its label is 1."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "score": model.probabilities(_to_feature_matrix(batch["statistics"])),
        }

    return map_batches(features_df, score_batch, "doc_id long, score double")


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(STATISTICS)).astype(np.float64)


def _compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    encoded_texts = zip(
        batch["text"].cast(pa.binary()).to_pylist(),
        words.by_text(np.arange(len(word_lengths))),
    )
    rows = [
        [
            *_byte_class_fractions(text),
            *_word_statistics(word_ids, word_lengths),
            *_line_statistics(text),
        ]
        for text, word_ids in encoded_texts
    ]
    return {"doc_id": batch["doc_id"], "statistics": list(np.array(rows, np.float32))}


def _byte_class_fractions(text: bytes) -> np.ndarray:
    return (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )


def _word_statistics(word_ids: np.ndarray, word_lengths: np.ndarray) -> list[float]:
    if not len(word_ids):
        return [0.0] * len(_WORD_STATISTICS)
    lengths = word_lengths[word_ids]
    frequencies = _frequencies(word_ids)
    counts = [
        lengths.sum(),
        np.count_nonzero(lengths <= 3),
        len(frequencies),
        frequencies.max(),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        len(_frequencies(word_ids[1:] << 32 | word_ids[:-1])),
    ]
    return [len(word_ids), *(count / len(word_ids) for count in counts)]


def _line_statistics(text: bytes) -> list[float]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        [len(text) / len(lines), len(set(lines)) / len(lines)] if lines else [0.0, 0.0]
    )


def _frequencies(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_counts=True)[1]

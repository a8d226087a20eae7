"""Banded alignment of shingle sequences, used to cluster near-duplicates within a block.

The edit similarity of two sequences is ``1 - edit_distance / length_of_longer_sequence``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from dockmart.llm.arrays import offsets
from dockmart.llm.order_minhash import hash_with_occurrence_index

_UNREACHED = np.full(2, -(2**40))

# Maximum number of elements compared at once when extending diagonals.
_MAX_CELLS = 2**20


def max_edit_distance(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the largest edit distance that meets ``min_similarity``, given the longer length of each pair."""
    return np.floor(lengths * (1 - min_similarity) + 1e-9).astype(np.int64)


def within_edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between ``left`` and ``right`` is at most ``limit``.

    Follows Ukkonen (1985): for each edit count, track the furthest position in ``left`` reached on each diagonal.
    The band includes only diagonals that can still reach the end, so time is quadratic in the edit distance and
    memory is linear.
    """
    target_diag = len(right) - len(left)
    min_length = min(len(left), len(right))
    if abs(target_diag) > limit:
        return False
    if (
        abs(target_diag) + np.count_nonzero(left[:min_length] != right[:min_length])
        <= limit
    ):
        return True
    base_diag, furthest = 0, np.zeros(1, np.int64)
    for remaining_edits in range(limit, -1, -1):
        min_diag = max(base_diag, target_diag - remaining_edits, -len(left))
        max_diag = min(
            base_diag + len(furthest) - 1, target_diag + remaining_edits, len(right)
        )
        diagonals = np.arange(min_diag, max_diag + 1)
        furthest = _extend_diagonals(
            left,
            right,
            diagonals,
            furthest[min_diag - base_diag : max_diag - base_diag + 1],
        )
        if min_diag <= target_diag <= max_diag and furthest[
            target_diag - min_diag
        ] == len(left):
            return True
        padded = np.concatenate([_UNREACHED, furthest, _UNREACHED])
        base_diag = min_diag - 1
        furthest = np.maximum(padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1)
    return False


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, diagonals: np.ndarray, furthest: np.ndarray
) -> np.ndarray:
    """Advance each diagonal past matching elements, increasing the stride for diagonals that keep matching."""
    ends = np.minimum(len(left), len(right) - diagonals)
    furthest = np.minimum(furthest, ends)
    next_equal = left.take(furthest, mode="clip") == right.take(
        furthest + diagonals, mode="clip"
    )
    active = np.flatnonzero(next_equal & (furthest < ends))
    stride = 8
    while len(active):
        stride = max(1, min(8 * stride, _MAX_CELLS // len(active)))
        positions = furthest[active, None] + np.arange(stride)
        equal = left.take(positions, mode="clip") == right.take(
            positions + diagonals[active, None], mode="clip"
        )
        match_lengths = np.logical_and.accumulate(
            equal & (positions < ends[active, None]), axis=1
        ).sum(axis=1)
        furthest[active] += match_lengths
        active = active[match_lengths == stride]
    return furthest


def merge_similar_clusters(
    sequences: Sequence[np.ndarray], labels: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Merge the clusters of any two sequences that meet ``min_similarity``, keeping the smallest cluster label.

    An alignment cannot match more shingles than the two sequences share, which prunes most pairs with no false
    negatives. The remaining pairs are aligned, most likely first, unless they are already in the same cluster.
    """
    order = np.argsort([len(seq) for seq in sequences], kind="stable")
    sequences, labels = [sequences[index] for index in order], labels[order]
    lengths = np.array([len(seq) for seq in sequences])
    max_edits = max_edit_distance(lengths, min_similarity)
    bounds = offsets(lengths)
    min_overlap = lengths - max_edits
    distinct, codes = np.unique(
        np.concatenate([hash_with_occurrence_index(seq) for seq in sequences]),
        return_inverse=True,
    )

    for shorter, end in enumerate(np.searchsorted(min_overlap, lengths, "right")):
        candidates = np.arange(shorter + 1, end)
        if (labels[candidates] == labels[shorter]).all():
            continue
        start = bounds[shorter + 1]
        in_shorter = np.zeros(len(distinct), bool)
        in_shorter[codes[bounds[shorter] : start]] = True
        overlap = np.add.reduceat(
            in_shorter[codes[start : bounds[end]]],
            bounds[candidates] - start,
            dtype=np.int64,
        )
        margin = overlap - min_overlap[candidates]
        for longer in candidates[
            np.argsort(-margin, kind="stable")[: np.count_nonzero(margin >= 0)]
        ]:
            pair = labels[shorter], labels[longer]
            if pair[0] != pair[1] and within_edit_distance(
                sequences[shorter], sequences[longer], max_edits[longer]
            ):
                labels[labels == max(pair)] = min(pair)
    return labels[np.argsort(order)]

"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth. Each array has one row per tree.

    Node ``i`` routes a sample to ``2i + 2`` if its ``feature`` exceeds the ``threshold``, otherwise to ``2i + 1``.
    Nodes without a split have an infinite threshold. Values in ``leaves`` are added to ``bias`` in log-odds space.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample. Traversal is vectorized over samples and trees."""
        n_trees, n_splits = self.feature.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.feature[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.threshold[trees, nodes])
        return _logistic(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))

    def to_json(self) -> str:
        """Serialize the model to JSON. See :meth:`from_json`."""
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> Forest:
        """Deserialize a model written by :meth:`to_json`."""
        fields = json.loads(text)
        return cls(
            fields.pop("bias"),
            **{name: np.array(value) for name, value in fields.items()},
        )


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``l2`` regularizes leaf values; ``min_weight`` is the minimum Hessian sum per leaf."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 128
    l2: float = 2.0
    min_weight: float = 0.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Minimize logistic loss with one Newton step per tree. A model fitted on empty input always predicts 0.5."""
        edges = np.stack([self._bin_edges(column) for column in samples.T])
        binned = np.stack(
            [
                np.searchsorted(bounds, column)
                for bounds, column in zip(edges, samples.T)
            ]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), bias)
        fitted_trees = []
        for _ in range(self.trees):
            probs = _logistic(margins)
            feature, split_bin, leaves, leaf_indices = self._grow(
                binned, probs - labels, probs * (1 - probs)
            )
            fitted_trees.append((feature, edges[feature, split_bin], leaves))
            margins += leaves[leaf_indices]
        return Forest(bias, *map(np.stack, zip(*fitted_trees)))

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return the inclusive upper edge of each quantile bin. The last bin is unbounded."""
        quantiles = np.arange(1, self.bins) / self.bins
        return np.append(
            np.quantile(column if len(column) else [0.0], quantiles), np.inf
        )

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Fit one tree. Return each split's feature and last left bin, the leaf values, and each sample's leaf."""
        sample_indices = np.arange(len(gradients))
        nodes, features, split_bins = np.zeros(len(gradients), np.intp), [], []
        for level in range(self.depth):
            histograms = (
                self._histograms(binned, nodes, 2**level, values)
                for values in (gradients, hessians)
            )
            feature, split_bin = self._best_splits(*histograms)
            nodes = 2 * nodes + (
                binned[feature[nodes], sample_indices] > split_bin[nodes]
            )
            features.append(feature)
            split_bins.append(split_bin)
        gradient, hessian = (
            np.bincount(nodes, values, 2**self.depth)
            for values in (gradients, hessians)
        )
        leaves = -self.learning_rate * gradient / (hessian + self.l2)
        return np.concatenate(features), np.concatenate(split_bins), leaves, nodes

    def _histograms(
        self, binned: np.ndarray, nodes: np.ndarray, n_nodes: int, values: np.ndarray
    ) -> np.ndarray:
        """Sum ``values`` by node, feature and bin."""
        node_offsets = nodes * self.bins
        by_feature = [
            np.bincount(node_offsets + column, values, n_nodes * self.bins)
            for column in binned
        ]
        return np.stack(
            [sums.reshape(n_nodes, self.bins) for sums in by_feature], axis=1
        )

    def _best_splits(
        self, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        def score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
            return gradient**2 / (hessian + self.l2)

        left = np.stack([gradients, hessians]).cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        is_valid = np.minimum(left[1], right[1]) >= self.min_weight
        gains = np.where(
            is_valid, score(*left) + score(*right) - score(*parent), 0
        ).reshape(len(gradients), -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(gains.max(axis=1) > 0, split_bin, self.bins - 1)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))

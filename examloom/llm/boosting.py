"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import json
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth, one per row of each array. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1. Traversal is level-wise, vectorised over samples and trees."""
        num_trees, num_splits = self.features.shape
        tree_indices = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            flat_indices = tree_indices * num_splits + nodes
            values = np.take_along_axis(
                samples, self.features.take(flat_indices), axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds.take(flat_indices))
        return _sigmoid(
            self.bias + self.leaves[tree_indices, nodes - num_splits].sum(axis=1)
        )

    def to_json(self) -> str:
        """Serialise the model to a JSON string."""
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> "Forest":
        """Deserialise a model from the output of `to_json`."""
        return cls(
            **{name: np.array(value) for name, value in json.loads(text).items()}
        )


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for training a forest by Newton boosting on the logistic loss."""

    trees: int = 50
    depth: int = 4
    learning_rate: float = 0.25
    bins: int = 128
    l2: float = 2.0
    min_leaf_rows: int = 5
    min_gain: float = 6.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to 0/1 labels. With an empty training set, the model always predicts class 1."""
        edges = np.array([self._edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, samples.T)
            ]
        )
        positive_rate = min((labels.sum() + 1) / (len(labels) + 1), 0.999)
        bias = float(np.log(positive_rate / (1 - positive_rate)))

        margins = np.full(len(samples), bias)
        fitted_trees = []
        for _ in range(self.trees):
            predicted = _sigmoid(margins)
            gradients, hessians = labels - predicted, predicted * (1 - predicted)
            nodes, features, split_bins = np.zeros(len(samples), np.intp), [], []
            for level in range(self.depth):
                feature, split_bin = self._best_splits(
                    binned, nodes, 2**level, gradients, hessians
                )
                nodes = 2 * nodes + (
                    binned[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
                )
                features = [*features, *feature]
                split_bins = [*split_bins, *split_bin]
            gradient, hessian = (
                np.bincount(nodes, weights, 2**self.depth)
                for weights in (gradients, hessians)
            )
            leaves = self.learning_rate * gradient / (hessian + self.l2)
            margins += leaves[nodes]
            fitted_trees.append((features, edges[features, split_bins], leaves))
        return Forest(bias, *map(np.array, zip(*fitted_trees)))

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Compute upper bin edges as midpoints between each quantile and the next larger value. The last is infinite."""
        edges = np.full(self.bins, np.inf)
        if len(values):
            quantiles = np.unique(
                np.quantile(values, np.arange(1, self.bins) / self.bins, method="lower")
            )
            distinct = np.append(np.unique(values), np.inf)
            edges[: len(quantiles)] = (
                quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]
            ) / 2
        return edges

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's split feature and highest left-child bin (the last bin if no gain exceeds `min_gain`)."""
        flat_bins = nodes * self.bins + binned
        histograms = [
            [np.bincount(bins, weights, num_nodes * self.bins) for bins in flat_bins]
            for weights in (gradients, hessians, None)
        ]
        left = (
            np.reshape(histograms, (3, len(binned), num_nodes, self.bins))
            .cumsum(axis=3)
            .swapaxes(1, 2)
        )
        parent = left[..., -1:]
        right = parent - left
        left_score, right_score, parent_score = (
            stats[0] ** 2 / (stats[1] + self.l2) for stats in (left, right, parent)
        )
        has_min_rows = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gains = np.where(
            has_min_rows, left_score + right_score - parent_score, 0
        ).reshape(num_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(
            gains.max(axis=1) > self.min_gain, split_bin, self.bins - 1
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2

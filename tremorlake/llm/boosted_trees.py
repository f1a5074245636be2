"""Histogram-based gradient boosting for binary classification, with the trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `ridge` is the L2 regularization term, which shrinks leaves with low support."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    min_leaf_rows: int = 5
    ridge: float = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right when its feature exceeds the threshold. A node with no positive split gain has an
    infinite threshold, so all samples descend to the same depth and traversal can be vectorized.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        tree_ids = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> "BoostedTrees":
        """Fit by minimizing logistic loss with Newton steps. With no samples, the model always predicts 0.5."""
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        shape = (params.trees if len(samples) else 0, 2**params.depth - 1)
        model = cls(
            bias,
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros((shape[0], shape[1] + 1)),
        )
        edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(upper_edges, column)
                for upper_edges, column in zip(edges, samples.T)
            ]
        )
        margins = np.full(len(samples), bias)
        for tree in range(shape[0]):
            predicted = _sigmoid(margins)
            gradients, hessians = predicted - labels, predicted * (1 - predicted)
            nodes = np.zeros(len(samples), np.intp)
            for width in 2 ** np.arange(params.depth):
                split_features, split_bins = _find_best_splits(
                    binned, nodes, width, gradients, hessians, params
                )
                model.features[tree, width - 1 : 2 * width - 1] = split_features
                model.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                    split_features, split_bins
                ]
                nodes = 2 * nodes + (
                    binned[split_features[nodes], np.arange(len(samples))]
                    > split_bins[nodes]
                )
            gradient_sums, hessian_sums = (
                np.bincount(nodes, weights, shape[1] + 1)
                for weights in (gradients, hessians)
            )
            model.leaves[tree] = (
                -params.learning_rate * gradient_sums / (hessian_sums + params.ridge)
            )
            margins += model.leaves[tree, nodes]
        return model


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values. The last is infinite."""
    edges = np.full(num_bins, np.inf)
    if len(values):
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.unique(
            np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
        )
        edges[: len(quantiles)] = (
            quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]
        ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level.

    If no split has a positive gain, all bins go to the left child.
    """
    hist_indices = nodes * params.bins + binned
    hist_size = width * params.bins
    histograms = np.array(
        [
            [np.bincount(idx, weights, hist_size) for idx in hist_indices]
            for weights in (gradients, hessians, None)
        ]
    )
    left = (
        histograms.reshape(3, len(binned), width, params.bins)
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.ridge)

    is_valid_split = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid_split, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(width, -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return split_features, np.where(gains.max(axis=1) > 0, split_bins, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)

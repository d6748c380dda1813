"""Histogram-based gradient-boosted trees with logistic loss, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, stored one per row in level order.

    Node ``i`` routes a sample to node ``2i + 2`` if its feature exceeds the threshold, and to
    ``2i + 1`` otherwise. A node that doesn't split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each sample."""
        return sigmoid(self.margins(samples))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1, vectorized over samples and trees at each level."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.bias + self.leaves[trees, nodes - num_internal].sum(axis=1)

    def as_sql(self, features_col: str) -> str:
        """Compile :meth:`margins` to a Spark SQL expression over the array ``features_col``."""
        num_trees, num_internal = self.features.shape

        def node_to_sql(tree: int, node: int) -> str:
            if node >= num_internal:
                return f"{float(self.leaves[tree, node - num_internal])!r}D"
            threshold = float(self.thresholds[tree, node])
            left = node_to_sql(tree, 2 * node + 1)
            if threshold == np.inf:
                return left
            condition = f"{features_col}[{self.features[tree, node]}] > {threshold!r}D"
            return f"if({condition}, {node_to_sql(tree, 2 * node + 2)}, {left})"

        trees_sql = ", ".join(node_to_sql(tree, 0) for tree in range(num_trees))
        return f"aggregate(array({trees_sql}), {self.bias!r}D, (total, leaf) -> total + leaf)"


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``ridge`` is the L2 penalty; ``min_leaf`` is the minimum leaf size."""

    trees: int = 100
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    ridge: float = 5.0
    min_leaf: int = 5
    min_gain: float = 2.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Train on 0/1 ``labels``. With no samples, the model always predicts 0.5."""
        bin_edges = np.zeros((samples.shape[1], self.bins - 1))
        if len(samples):
            bin_edges = np.quantile(
                samples, np.arange(1, self.bins) / self.bins, axis=0
            ).T
        binned = np.column_stack(list(map(np.searchsorted, bin_edges, samples.T)))
        num_leaves = 2**self.depth
        forest = Forest(
            float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
            np.zeros((self.trees, num_leaves - 1), np.intp),
            np.zeros((self.trees, num_leaves - 1)),
            np.zeros((self.trees, num_leaves)),
        )
        margins = np.full(len(samples), forest.bias)
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            probs = sigmoid(margins)
            gradients, hessians = probs - labels, probs * (1 - probs)
            nodes = np.zeros(len(samples), np.intp)
            for num_nodes in 2 ** np.arange(self.depth):
                feature, split_bin, gain = self._splits(
                    binned, nodes, num_nodes, gradients, hessians
                )
                threshold = np.where(
                    gain > self.min_gain, bin_edges[feature, split_bin], np.inf
                )
                features[num_nodes - 1 : 2 * num_nodes - 1] = feature
                thresholds[num_nodes - 1 : 2 * num_nodes - 1] = threshold
                values = samples[np.arange(len(samples)), feature[nodes]]
                nodes = 2 * nodes + (values > threshold[nodes])
            grad_sum, hess_sum = (
                np.bincount(nodes, x, num_leaves) for x in (gradients, hessians)
            )
            leaves[:] = -self.learning_rate * grad_sum / (hess_sum + self.ridge)
            margins += leaves[nodes]
        return forest

    def _splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best split for each node in a level as (feature, last left bin, gain)."""
        num_features = binned.shape[1]
        flat_bins = (
            (nodes[:, None] * num_features + np.arange(num_features)) * self.bins
            + binned
        ).ravel()
        histograms = [
            np.bincount(flat_bins, weights, num_nodes * num_features * self.bins)
            for weights in (
                np.repeat(gradients, num_features),
                np.repeat(hessians, num_features),
                None,
            )
        ]
        cumulative = np.reshape(
            histograms, (3, num_nodes, num_features, self.bins)
        ).cumsum(axis=-1)
        left = cumulative[..., :-1]
        parent = cumulative[..., -1:]
        right = parent - left
        scores = [
            grad_sum**2 / (hess_sum + self.ridge)
            for grad_sum, hess_sum, _ in (left, right, parent)
        ]
        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf
        gains = np.where(is_valid, scores[0] + scores[1] - scores[2], -np.inf).reshape(
            num_nodes, -1
        )
        return *np.divmod(gains.argmax(axis=1), self.bins - 1), gains.max(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)

"""Histogram-based gradient-boosted decision trees for binary classification.

Feature matrices have shape (features, examples). Trees are complete and stored in level order, so a
batch of examples can traverse them with vectorised array lookups.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
# Added to each leaf's Hessian sum to shrink the values of leaves with few examples towards 0.
_L2_REGULARISATION = 5.0


@dataclass(frozen=True)
class Tree:
    """A decision tree. Node ``i`` routes to ``2i + 2`` above its threshold, else to ``2i + 1``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, examples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each example."""
        num_examples = examples.shape[1]
        columns = np.arange(num_examples)
        nodes = np.zeros(num_examples, np.int64)
        row_offsets = self.features * num_examples
        for _ in range(len(self.cuts).bit_length()):
            nodes += (
                nodes
                + 1
                + (
                    examples.take(row_offsets.take(nodes) + columns)
                    > self.cuts.take(nodes)
                )
            )
        return self.leaves.take(nodes - len(self.cuts))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose predictions sum to log odds."""

    trees: tuple[Tree, ...]

    def log_odds(self, examples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each example."""
        return sum(tree.predict(examples) for tree in self.trees)

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        trees: int = 200,
        depth: int = 5,
        learning_rate: float = 0.2,
        examples_per_tree: int = 5000,
        seed: int = 0,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimising logistic loss with Newton steps.

        Each tree samples examples in proportion to gradient magnitude and reweights them to correct
        the bias, so the many well-classified examples cost almost nothing. Each tree also uses a
        random half of the features, so the model doesn't rely too heavily on any one of them.
        """
        rng = np.random.default_rng(seed)
        bin_edges = np.array([_compute_bin_edges(values) for values in examples])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, examples)], np.uint8
        )
        log_odds, fitted_trees = np.zeros(len(labels)), []
        for _ in range(trees):
            probs = 1 / (1 + np.exp(-log_odds))
            gradient = probs - labels
            hessian = probs * (1 - probs)
            weights = np.abs(gradient) + 1e-9
            sample_probs = np.minimum(examples_per_tree * weights / weights.sum(), 1)
            sample_ids = np.flatnonzero(rng.random(len(sample_probs)) < sample_probs)
            derivatives = (
                np.array([gradient[sample_ids], hessian[sample_ids]])
                / sample_probs[sample_ids]
            )
            feature_ids = rng.permutation(len(bins))[len(bins) // 2 :]
            split_features, split_bins, leaf_values = _grow_tree(
                bins[np.ix_(feature_ids, sample_ids)], derivatives, depth
            )
            fitted_trees.append(
                Tree(
                    feature_ids[split_features],
                    bin_edges[feature_ids[split_features], split_bins],
                    learning_rate * leaf_values,
                )
            )
            log_odds += fitted_trees[-1].predict(examples)
        return cls(tuple(fitted_trees))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: its distinct values if there are few, else quantiles."""
    edges = np.unique(values)
    if len(edges) >= _NUM_BINS:
        edges = np.quantile(values, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower")
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, derivatives: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split feature and highest left-branch bin, and each leaf's Newton step."""
    num_features, num_examples = bins.shape
    feature_bins = bins + _NUM_BINS * np.arange(num_features)[:, None]
    weights = np.tile(derivatives, num_features)
    nodes, splits = np.zeros(num_examples, np.int64), []

    def compute_gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _L2_REGULARISATION)

    for level in range(depth):
        hist_indices = (feature_bins + nodes * (num_features * _NUM_BINS)).ravel()
        histograms = [
            np.bincount(hist_indices, row, 2**level * num_features * _NUM_BINS)
            for row in weights
        ]
        left_sums = np.reshape(histograms, (2, -1, num_features, _NUM_BINS)).cumsum(
            axis=-1
        )
        splits.append(
            (compute_gain(left_sums) + compute_gain(left_sums[..., -1:] - left_sums))
            .reshape(2**level, -1)
            .argmax(1)
        )
        split_features, split_bins = np.divmod(splits[-1][nodes], _NUM_BINS)
        nodes += nodes + (bins[split_features, np.arange(num_examples)] > split_bins)

    gradient, hessian = (np.bincount(nodes, row, 2**depth) for row in derivatives)
    return *np.divmod(np.concatenate(splits), _NUM_BINS), -gradient / (
        hessian + _L2_REGULARISATION
    )

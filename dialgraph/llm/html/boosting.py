"""Gradient-boosted trees for binary classification (Friedman, 2001), small enough for any task.

The trees are oblivious: all nodes of a level use the same split. Prediction is then a few
vectorised comparisons, so a page's nodes can be scored in the same task that parsed it.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 16
_ROWS_PER_TREE = 6000
_FEATURE_FRACTION = 0.5
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing, per tree, each level's feature and threshold and each leaf's value."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for ``values`` of shape (features, rows)."""
        total = np.zeros(values.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            total += leaves.take(_leaf_indices(values, features, thresholds))
        return total


def fit_trees(
    values: np.ndarray,
    labels: np.ndarray,
    trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the logistic loss. Training is deterministic.

    Each tree's splits are chosen on rows sampled in proportion to their absolute residual, and its
    leaf values are then fitted on all rows.
    """
    rng = np.random.default_rng(0)
    edges = np.array([_bin_edges(column) for column in values])
    bins = np.array(
        [edge.searchsorted(column) for edge, column in zip(edges, values)], np.uint8
    )
    log_odds, ensemble = np.zeros(len(labels)), []
    for _ in range(trees):
        prob = 0.5 + 0.5 * np.tanh(log_odds / 2)
        residual, hessian = labels - prob, prob * (1 - prob)
        magnitude = np.abs(residual) + 1e-9
        sample_prob = np.minimum(1, magnitude * (_ROWS_PER_TREE / magnitude.sum()))
        rows = np.flatnonzero(rng.random(len(labels)) < sample_prob)
        feature_subset = rng.permutation(len(values))[
            : max(1, round(len(values) * _FEATURE_FRACTION))
        ]
        weighted_stats = (
            stat[rows] / sample_prob[rows] for stat in (residual, hessian)
        )
        selected, split_bins = _find_best_splits(
            bins[np.ix_(feature_subset, rows)], *weighted_stats, depth
        )
        features = feature_subset[selected]
        thresholds = edges[feature_subset[selected], split_bins]
        leaf = _leaf_indices(values, features, thresholds).astype(np.intp)
        residual_sums, hessian_sums = (
            np.bincount(leaf, stat, 1 << depth) for stat in (residual, hessian)
        )
        leaves = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
        log_odds += leaves[leaf]
        ensemble.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*ensemble)))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, weighting values by sqrt(count) so rare ones also get a bin."""
    distinct, counts = np.unique(column, return_counts=True)
    cum_weights = np.cumsum(
        np.sqrt(counts) if len(distinct) >= _BINS else np.ones(len(distinct))
    )
    lower_idx = cum_weights.searchsorted(np.linspace(0, cum_weights[-1], _BINS)[:-1])
    return (
        distinct[lower_idx] + distinct[np.minimum(lower_idx + 1, len(distinct) - 1)]
    ) / 2


def _find_best_splits(
    bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Return, per level, the feature and last left-hand bin that maximise gain over all leaves."""
    num_features = len(bins)
    leaf = np.zeros(bins.shape[1], np.intp)
    splits = []
    feature_bins = bins + np.arange(num_features)[:, None] * _BINS
    stats = np.tile(residual, num_features), np.tile(hessian, num_features)
    for level in range(depth):
        hist_idx, shape = (feature_bins + leaf * num_features * _BINS).ravel(), (
            1 << level,
            num_features,
            _BINS,
        )
        g, h = (
            np.bincount(hist_idx, stat, np.prod(shape)).reshape(shape).cumsum(2)
            for stat in stats
        )
        gain = g**2 / (h + _L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _L2_PENALTY
        )
        feature, split_bin = divmod(gain.sum(axis=0)[:, :-1].argmax(), _BINS - 1)
        leaf = 2 * leaf + (bins[feature] > split_bin)
        splits.append((feature, split_bin))
    return np.array(splits).T


def _leaf_indices(
    values: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf = np.zeros(values.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf += leaf + (values[feature] > threshold)
    return leaf

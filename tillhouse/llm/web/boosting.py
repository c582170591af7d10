"""Gradient-boosted trees for binary classification, trained with Newton steps on binned features (Friedman, 2001).

The trees are oblivious: all nodes at a level use the same split. Inference therefore takes a few vectorized
comparisons and one lookup per tree, which is cheap enough to run on every node of every page during parsing.
"""

from dataclasses import dataclass

import numpy as np

_BINS, _DEPTH = 32, 6
_LEARNING_RATE, _PENALTY = 0.35, 1.0
_ROWS_PER_TREE, _FEATURE_SHARE = 6_000, 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees, each with a feature and threshold per level and a log-odds value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, n_trees: int, seed: int = 0
    ) -> "BoostedTrees":
        """Fit the ensemble by minimising log loss. ``values`` has shape (n_features, n_samples)."""
        rng = np.random.default_rng(seed)
        edges = np.array([_bin_edges(row) for row in values])
        bins = np.array(
            [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, values)]
        )
        logits, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probability = (1 + np.tanh(logits / 2)) / 2
            residuals, hessians = labels - probability, probability * (1 - probability)
            features, split_bins = _choose_splits(bins, residuals, hessians, rng)
            leaf_ids = _leaf_indices(bins, features, split_bins)
            residual_sums, hessian_sums = (
                np.bincount(leaf_ids, stat, 1 << _DEPTH)
                for stat in (residuals, hessians)
            )
            leaf_values = _LEARNING_RATE * residual_sums / (hessian_sums + _PENALTY)
            logits += leaf_values[leaf_ids]
            trees.append((features, edges[features, split_bins], leaf_values))
        return cls(*map(np.array, zip(*trees)))

    def logits(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each sample (column of ``values``)."""
        total = np.zeros(values.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            total += leaf_values.take(_leaf_indices(values, features, thresholds))
        return total


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantiles of all values and of the distinct values, so that splits can also isolate rare values."""
    levels = np.linspace(0, 1, _BINS // 2, endpoint=False)
    quantiles = np.quantile(values, levels[1:], method="lower")
    return np.sort(
        np.append(quantiles, np.quantile(np.unique(values), levels, method="lower"))
    )


def _leaf_indices(
    values: np.ndarray, features: list[int], thresholds: list[float]
) -> np.ndarray:
    leaf_ids = np.zeros(values.shape[1], np.uint8)
    for feature, threshold in zip(features, thresholds):
        leaf_ids += leaf_ids + (values[feature] > threshold)
    return leaf_ids


def _choose_splits(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    rng: np.random.Generator,
) -> tuple[list[int], list[int]]:
    """Choose the best feature and bin for each level, using an importance sample that favours large residuals."""
    importance = np.abs(residuals) + 1e-4
    sample_probs = np.minimum(importance * _ROWS_PER_TREE / importance.sum(), 1)
    rows = np.flatnonzero(rng.random(len(sample_probs)) < sample_probs)
    sampled_features = rng.permutation(len(bins))[
        : max(1, round(len(bins) * _FEATURE_SHARE))
    ]
    sampled_bins = bins[np.ix_(sampled_features, rows)]
    weighted_stats = [stat[rows] / sample_probs[rows] for stat in (residuals, hessians)]

    features = []
    split_bins = []
    leaf_ids = np.zeros(len(rows), np.int64)
    for level in range(_DEPTH):
        hist_indices = leaf_ids * _BINS + sampled_bins
        histograms = np.array(
            [
                [np.bincount(row, stat, _BINS << level) for row in hist_indices]
                for stat in weighted_stats
            ]
        )
        left = histograms.reshape(2, len(sampled_features), -1, _BINS).cumsum(axis=-1)
        gain = sum(
            side[0] ** 2 / (side[1] + _PENALTY)
            for side in (left, left[..., -1:] - left)
        ).sum(axis=1)
        best_index, split_bin = divmod(int(gain.argmax()), _BINS)
        features.append(int(sampled_features[best_index]))
        split_bins.append(split_bin)
        leaf_ids += leaf_ids + (sampled_bins[best_index] > split_bin)
    return features, split_bins

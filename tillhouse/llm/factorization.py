"""A second-order factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from dataclasses import dataclass

import numpy as np

_STEPS, _BATCH_ROWS = 500, 96
_WEIGHT_RATE, _FACTOR_RATE = 0.5, 0.02
_FACTOR_INIT_SCALE = 0.02


@dataclass(frozen=True)
class SparseRows:
    """A matrix in CSR format: row i spans entries ``bounds[i]`` to ``bounds[i + 1]`` and must not be empty."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the entries of each row, along the last axis."""
        return np.add.reduceat(entry_values, self.bounds[:-1], axis=-1)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per entry in that row, along the last axis."""
        return np.repeat(row_values, np.diff(self.bounds), axis=-1)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select the rows at the given indices."""
        row_lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        bounds = np.append(0, np.cumsum(row_lengths))
        entry_indices = np.arange(bounds[-1]) + np.repeat(
            self.bounds[row_indices] - bounds[:-1], row_lengths
        )
        return SparseRows(
            bounds, self.features[entry_indices], self.values[entry_indices]
        )


@dataclass
class FactorizationMachine:
    """A bias, linear weights and one column of latent ``factors`` per feature, whose dot products weight interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        l2_penalties: np.ndarray,
        rank: int,
        seed: int = 0,
    ) -> "FactorizationMachine":
        """Minimise log loss with mini-batch AdaGrad. ``l2_penalties`` holds each feature's penalty per occurrence."""
        rng = np.random.default_rng(seed)
        n_features = len(l2_penalties)
        is_seen = np.bincount(rows.features, minlength=n_features) > 0
        model = cls(
            0.0,
            np.zeros(n_features),
            rng.normal(0, _FACTOR_INIT_SCALE, (rank, n_features)) * is_seen,
        )
        learning_rates = np.array([_WEIGHT_RATE] + [_FACTOR_RATE] * rank)[:, None]
        grad_sq_sum = np.ones((1 + rank, n_features))
        bias_grad_sq_sum = 1.0

        for _ in range(_STEPS if len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            batch = rows.take(batch_indices)
            errors = model.probabilities(batch) - labels[batch_indices]
            feature_ids, inverse_indices, counts = np.unique(
                batch.features, return_inverse=True, return_counts=True
            )
            gradient = np.stack(
                [
                    np.bincount(inverse_indices, entry_grads)
                    for entry_grads in model._slopes(batch) * batch.spread(errors)
                ]
            )
            gradient += (
                l2_penalties[feature_ids]
                * counts
                * np.vstack([model.weights[feature_ids], model.factors[:, feature_ids]])
            )

            grad_sq_sum[:, feature_ids] += gradient**2
            step = learning_rates * gradient / np.sqrt(grad_sq_sum[:, feature_ids])
            model.weights[feature_ids] -= step[0]
            model.factors[:, feature_ids] -= step[1:]
            bias_grad_sq_sum += errors.sum() ** 2
            model.bias -= _WEIGHT_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute log-odds in linear time: pairwise interactions sum to (square of sum - sum of squares) / 2."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        interactions = (
            (rows.sums(terms) ** 2).sum(axis=0) - rows.sums((terms**2).sum(axis=0))
        ) / 2
        return (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return (1 + np.tanh(self.logits(rows) / 2)) / 2

    def _slopes(self, rows: SparseRows) -> np.ndarray:
        """Return, for each entry, the gradient of its row's logit with respect to its feature's weight and factors."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        return np.vstack(
            [rows.values, rows.values * (rows.spread(rows.sums(terms)) - terms)]
        )

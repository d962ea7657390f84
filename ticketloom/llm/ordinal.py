"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

    P(grade > k | x) = sigmoid(weights . x - thresholds[k]),   thresholds[0] <= thresholds[1] <= ...

All thresholds share the same weights, so the predicted probabilities are monotonic in k.
"""

from dataclasses import dataclass

import numpy as np

TOLERANCE = 1e-6
MAX_STEPS = 20_000


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * residuals[self.row], self.shape[1])

    def columns(self, indices: np.ndarray) -> "SparseRows":
        """Select the columns at `indices`, which must be in ascending order."""
        mask = np.isin(self.column, indices)
        column = np.searchsorted(indices, self.column[mask])
        return SparseRows(
            (self.shape[0], len(indices)), self.row[mask], column, self.value[mask]
        )


def _log_sigmoid(values: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -values)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return np.exp(_log_sigmoid(scores[:, None] - thresholds))


def _loss_and_gradient(
    features: SparseRows, labels: np.ndarray, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the negative log-likelihood and its gradient.

    `params` holds the weights, the first threshold and the log gaps between consecutive thresholds.
    This parameterization keeps the thresholds ordered without an explicit constraint.
    """
    weights, (first_threshold, *log_gaps) = np.split(params, [features.shape[1]])
    gaps = np.exp(log_gaps)
    cutoffs = np.concatenate([[-np.inf], np.cumsum([first_threshold, *gaps]), [np.inf]])
    scores = features.times(weights)
    logp_above = _log_sigmoid(scores - cutoffs[labels])
    logp_below = _log_sigmoid(cutoffs[labels + 1] - scores)
    interior_counts = np.bincount(labels, minlength=len(cutoffs) - 1)[1:-1]
    loss = -(logp_above + logp_below).sum() - interior_counts @ np.log(-np.expm1(-gaps))

    p_lower = -np.expm1(logp_above)
    p_higher = -np.expm1(logp_below)
    cutoff_grad = np.bincount(labels, p_lower, len(cutoffs)) - np.bincount(
        labels + 1, p_higher, len(cutoffs)
    )
    cumulative_grad = np.cumsum(cutoff_grad[-2:0:-1])[::-1]
    log_gap_grad = gaps * (cumulative_grad[1:] - interior_counts / np.expm1(gaps))
    weight_grad = features.transposed_times(p_higher - p_lower)
    return loss, np.concatenate([weight_grad, cumulative_grad[:1], log_gap_grad])


def fit(
    features: SparseRows,
    labels: np.ndarray,
    penalty: float,
    least_weight: float = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds with an L1 `penalty`. Every class 0, 1, ... must occur in `labels`.

    Uses accelerated proximal gradient descent with backtracking and restarts. Each coordinate's step
    size is scaled to its feature's frequency. Raises `ArithmeticError` if the loss does not converge.
    """
    n_rows, n_features = features.shape
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / n_rows
    logits = np.log(label_cdf / (1 - label_cdf))
    params = lookahead = np.concatenate(
        [np.zeros(n_features), logits[:1], np.log(np.diff(logits))]
    )
    squared_norms = np.bincount(features.column, features.value**2, n_features)
    curvature = np.concatenate([squared_norms + 1e-9, np.full(len(logits), n_rows)])
    penalties = np.concatenate([np.full(n_features, penalty), np.zeros(len(logits))])
    loss_history = [np.inf]
    learning_rate = 1.0
    momentum_steps = 0
    for _ in range(MAX_STEPS):
        loss, gradient = _loss_and_gradient(features, labels, lookahead)
        while True:
            step_sizes = learning_rate / curvature
            updated = lookahead - step_sizes * gradient
            trial = np.sign(updated) * np.maximum(
                np.abs(updated) - step_sizes * penalties, 0
            )
            trial[:n_features] = np.maximum(trial[:n_features], least_weight)
            delta = trial - lookahead
            trial_loss = _loss_and_gradient(features, labels, trial)[0]
            if (
                trial_loss
                <= loss + gradient @ delta + (delta**2 / step_sizes).sum() / 2 + 1e-9
            ):
                break
            learning_rate /= 2
        loss_history.append(trial_loss + penalties @ np.abs(trial))
        momentum_steps = (
            momentum_steps + 1 if loss_history[-1] <= loss_history[-2] else 0
        )
        params, lookahead = trial, trial + momentum_steps / (momentum_steps + 3) * (
            trial - params
        )
        learning_rate *= 1.1
        if np.ptp(loss_history[-10:]) <= TOLERANCE * loss_history[-1]:
            weights, (first_threshold, *log_gaps) = np.split(params, [n_features])
            return weights, np.cumsum([first_threshold, *np.exp(log_gaps)])
    raise ArithmeticError(f"ordinal regression did not converge in {MAX_STEPS} steps")

"""Linear classifiers for sparse features. Each is trained in a single task on a bounded sample."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from loadcrest.llm.arrays import lengths_to_offsets, ranges

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 300


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: row n is the slice ``offsets[n]:offsets[n + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = np.diff(self.offsets)[rows]
        indices = ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[indices], self.values[indices]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum plus the intercept, which is the last weight."""
        sums = np.full(len(self.offsets) - 1, weights[-1], np.float64)
        non_empty = np.flatnonzero(np.diff(self.offsets))
        sums[non_empty] += np.add.reduceat(
            weights.take(self.columns) * self.values, self.offsets[non_empty]
        )
        return sums


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities."""
    return np.exp(-np.logaddexp(0, -scores))


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative."""
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its derivative."""
    hinge = np.maximum(1 - margins, 0)
    return hinge**2, -2 * hinge


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction from recent (step, gradient difference) pairs."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def fit_linear(
    rows: SparseRows,
    num_features: int,
    is_positive: np.ndarray,
    costs: np.ndarray,
    loss: Loss,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Fit ``num_features`` weights and an intercept by minimising the ``costs``-weighted loss plus an L2 penalty."""
    signs = np.where(is_positive, 1.0, -1.0)
    lengths = np.diff(rows.offsets)
    penalty = np.append(np.ones(num_features), 0.01)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses, derivatives = loss(signs * rows.scores(weights))
        score_grads = costs * signs * derivatives
        gradient = np.append(
            np.bincount(
                rows.columns,
                np.repeat(score_grads, lengths) * rows.values,
                num_features,
            ),
            score_grads.sum(),
        )
        return costs @ losses + penalty @ weights**2 / 2, gradient + penalty * weights

    weights, history = np.zeros(num_features + 1), []
    value, gradient = objective(weights)
    for _ in range(_MAX_ITERATIONS):
        step = _compute_lbfgs_direction(gradient, history)
        while (trial := objective(weights + step))[0] > value + 1e-4 * (
            gradient @ step
        ) and abs(step).max() > 1e-12:
            step /= 2
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        weights, (value, gradient) = weights + step, trial
        if improvement <= tolerance * value:
            break
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, grad_diff)]
    return weights

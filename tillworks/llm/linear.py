"""Logistic regression on a sparse sample that is known to fit in memory."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50
_CONJUGATE_STEPS = 40
_TOLERANCE = 1e-4


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def scaled(self, factors: np.ndarray) -> "Sparse":
        """Return a matrix with each column multiplied by its factor."""
        values = self.values * factors[self.columns]
        nonzero = values != 0
        return Sparse(
            self.rows[nonzero], self.columns[nonzero], values[nonzero], self.shape
        )

    def widened(self, dense: np.ndarray) -> "Sparse":
        """Return a matrix with the columns of ``dense`` appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return Sparse(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense.ravel()]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(features: Sparse, labels: np.ndarray, penalty: float) -> np.ndarray:
    """Fit weights minimizing L2-regularized log loss by Newton's method, ignoring NaN labels."""
    is_labeled, labels, features_t = (
        ~np.isnan(labels),
        np.nan_to_num(labels),
        features.transposed(),
    )

    def compute_loss(candidate: np.ndarray) -> float:
        margins = features.dot(candidate)
        sample_losses = np.logaddexp(0, margins) - labels * margins
        return sample_losses[is_labeled].sum() + penalty / 2 * candidate @ candidate

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features.dot(weights))
        gradient = features_t.dot(is_labeled * (probs - labels)) + penalty * weights
        step = _newton_step(
            features, is_labeled * probs * (1 - probs), gradient, penalty
        )
        current_loss = compute_loss(weights)
        if gradient @ step <= _TOLERANCE * current_loss:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _newton_step(
    features: Sparse, curvature: np.ndarray, gradient: np.ndarray, penalty: float
) -> np.ndarray:
    """Approximately solve ``Hessian @ step = gradient`` with the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(_CONJUGATE_STEPS):
        residual_sq_norm = residual @ residual
        if residual_sq_norm <= 0.01 * gradient @ gradient:
            break
        hessian_product = (
            features.transposed().dot(curvature * features.dot(direction))
            + penalty * direction
        )
        step_size = residual_sq_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / residual_sq_norm * direction
    return step

"""Logistic regression on a bounded sparse sample, fitted with the Newton conjugate gradient (Newton-CG) method."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

NEWTON_STEPS = 20
CONJUGATE_GRADIENT_STEPS = 12

_INTERCEPT_PENALTY = 0.01
_TOLERANCE = 1e-3


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ vector``."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``A.T @ vector``."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: CooMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise the weighted log-loss plus ``l2_penalty * ||weights||^2 / 2``."""
    penalties = np.append(np.full(features.shape[1], l2_penalty), _INTERCEPT_PENALTY)

    def matvec(weights: np.ndarray) -> np.ndarray:
        return features.times(weights[:-1]) + weights[-1]

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.append(features.transposed_times(vector), vector.sum())

    def loss(weights: np.ndarray, log_odds: np.ndarray) -> float:
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + penalties @ weights**2 / 2
        )

    def newton_step(weights: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
        gradient = (
            rmatvec(sample_weights * (probabilities - labels)) + penalties * weights
        )
        curvature = sample_weights * probabilities * (1 - probabilities)
        return _solve_conjugate_gradient(
            lambda vector: rmatvec(curvature * matvec(vector)) + penalties * vector,
            -gradient,
        )

    weights, log_odds = np.zeros(len(penalties)), np.zeros(len(labels))
    for _ in range(NEWTON_STEPS):
        prev_loss, step = loss(weights, log_odds), newton_step(
            weights, sigmoid(log_odds)
        )
        log_odds_delta = matvec(step)
        new_loss, step_size = min(
            (loss(weights + s * step, log_odds + s * log_odds_delta), s)
            for s in 2.0 ** np.arange(-10, 3)
        )
        weights, log_odds = (
            weights + step_size * step,
            log_odds + step_size * log_odds_delta,
        )
        if prev_loss - new_loss <= _TOLERANCE * prev_loss:
            break
    return weights[:-1], float(weights[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``A @ x = rhs``, where ``matvec`` applies the positive definite matrix ``A``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(CONJUGATE_GRADIENT_STEPS):
        if (residual_norm_sq := residual @ residual) <= _TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution

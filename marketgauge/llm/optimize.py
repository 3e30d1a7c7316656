"""Fit the weights of small models to a bounded training set."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def minimize(
    objective: Objective, num_weights: int, tolerance: float = 1e-7
) -> np.ndarray:
    """Minimize a positive, convex loss with L-BFGS, starting from zero weights.

    ``objective`` returns the loss and its gradient. Iteration stops once the relative improvement
    in the loss is at most ``tolerance``.
    """
    weights = np.zeros(num_weights)
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while True:
        step = -_lbfgs_direction(gradient, history)
        new_loss, new_gradient = objective(weights + step)
        while not new_loss <= loss + 1e-4 * _dot(gradient, step):
            step /= 2
            new_loss, new_gradient = objective(weights + step)
        weights += step
        if loss - new_loss <= tolerance * loss:
            return weights
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on a sparse matrix, with soft targets and per-column L2 penalties."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.bincount(rows, values * weights[columns], len(targets))
        loss = np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
        gradient = np.bincount(
            columns, values * (sigmoid(log_odds) - targets)[rows], len(weights)
        )
        return loss + _dot(penalties, weights**2) / 2, gradient + penalties * weights

    return minimize(objective, len(penalties))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product with a machine-independent summation order, unlike threaded BLAS."""
    return float(np.sum(a * b))

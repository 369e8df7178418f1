"""Fit small logistic models that calibrate detector scores into probabilities."""

from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 200


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    model: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    prior: np.ndarray,
    prior_std: np.ndarray | float = 3.0,
) -> np.ndarray:
    """Fit the MAP weights under a Gaussian prior by Fisher scoring. With no labels, return the prior mean ``prior``.

    ``model`` maps a weight vector to each example's log-odds and their Jacobian with respect to the weights.
    """
    weights = prior.astype(float)
    precision = np.ones(len(prior)) / np.square(prior_std)
    for _ in range(_MAX_ITERATIONS):
        log_odds, jacobian = model(weights)
        probabilities = sigmoid(log_odds)
        gradient = jacobian.T @ (labels - probabilities) - precision * (weights - prior)
        step = np.linalg.solve(
            (jacobian.T * probabilities * (1 - probabilities)) @ jacobian
            + np.diag(precision),
            gradient,
        )
        weights += step / max(1.0, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights

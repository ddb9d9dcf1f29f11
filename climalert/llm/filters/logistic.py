"""Logistic calibration on a small histogram."""

import numpy as np

_L2_PENALTY = 0.01
_NEWTON_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a count-weighted logistic regression and return the intercept and coefficients.

    A small L2 penalty keeps them finite when the classes are perfectly separable.
    """
    design_matrix = np.column_stack([np.ones(len(features)), features])

    def compute_loss(weights: np.ndarray) -> float:
        negative_margins = (1 - 2 * labels) * (design_matrix @ weights)
        return (
            counts @ np.logaddexp(0, negative_margins)
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (counts * (probabilities - labels))
            + _L2_PENALTY * weights
        )
        hessian = (
            design_matrix.T * counts * probabilities * (1 - probabilities)
        ) @ design_matrix
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights

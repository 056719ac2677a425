"""The sigmoid function and logistic regression on a small table of feature patterns with counts."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute a numerically stable sigmoid that avoids overflow and preserves small values."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_soft_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels, with a unit normal prior centred on `start`."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + ((weights - start) ** 2).sum() / 2

    weights = start
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + weights - start
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + np.eye(len(start)), gradient)
        while np.abs(step).max() >= _TOLERANCE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step = step / 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights = weights - step

"""Weak supervision: fit a label model to labeler votes without ground truth.

Fitting uses counts of distinct vote patterns, which Spark aggregates over the full corpus.
"""

from __future__ import annotations

import numpy as np

from millrace.llm.logistic import sigmoid

# Strength of the prior on each labeler's accuracy, as a pseudo-count of votes.
PRIOR_VOTES = 50
# Assume every labeler is better than chance but not perfect.
ACCURACY_RANGE = (0.6, 0.995)

_TOLERANCE = 1e-7


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability per row of votes, assuming independent labeler errors."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximization, initialized from `priors`.

    Only rows with multiple votes are used, since a single vote gives no evidence of accuracy.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = priors
    while True:
        posteriors = compute_posteriors(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        total_votes = counts @ (votes != 0)
        updated = np.clip(
            (expected_correct + PRIOR_VOTES * priors) / (total_votes + PRIOR_VOTES),
            *ACCURACY_RANGE,
        )
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            return updated
        accuracies = updated

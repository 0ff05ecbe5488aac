"""Weak supervision: train a classifier from labeling function votes, without ground truth.

Examples with identical votes and features are indistinguishable, so Spark aggregates a corpus of
any size to one count per combination. This module operates on those counts.
"""

import numpy as np

# Prior accuracy of each labeling function, and the strength of that prior as a pseudo-count.
PRIOR_RELIABILITY, PRIOR_EXAMPLES = 0.85, 20
# Clip estimates so that no labeling function is treated as worse than chance or as perfect.
RELIABILITY_LIMITS = (0.6, 0.99)
MAX_ITERATIONS = 500
TOLERANCE = 1e-7


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, using expectation-maximisation.

    `votes` has one row per combination and one column per labeling function: 1 for positive, -1
    for negative and 0 for abstain. Errors are assumed independent (Dawid and Skene, 1979).
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    # Ignore rows with fewer than two votes, as they carry no information about accuracy.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    for _ in range(MAX_ITERATIONS):
        positive_probs = compute_soft_labels(votes, reliabilities)[:, None]
        correct_votes = counts @ (
            positive_probs * (votes > 0) + (1 - positive_probs) * (votes < 0)
        )
        total_votes = counts @ np.abs(votes)
        estimate = (correct_votes + PRIOR_RELIABILITY * PRIOR_EXAMPLES) / (
            total_votes + PRIOR_EXAMPLES
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, *RELIABILITY_LIMITS)
        if np.abs(reliabilities - previous).max() < TOLERANCE:
            break
    return reliabilities


def log_odds(reliabilities: np.ndarray) -> np.ndarray:
    """Return the log-odds of each labeling function's reliability, used as its vote weight."""
    return np.log(reliabilities / (1 - reliabilities))


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of `votes`."""
    return _sigmoid(votes @ log_odds(reliabilities))


def fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels, L2-regularised towards `prior_weights`."""
    weights = prior_weights.astype(float)
    for _ in range(MAX_ITERATIONS):
        predictions = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (labels - predictions)) - (
            weights - prior_weights
        )
        hessian = (features.T * (counts * predictions * (1 - predictions))) @ features
        step = np.linalg.solve(hessian + np.eye(len(weights)), gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))

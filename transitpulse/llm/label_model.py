"""Train a label model from labeler votes without ground truth, as in data programming (Ratner et al., 2016).

Training uses only the frequency of each pattern of votes and traits, which Spark aggregates over the whole corpus.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Weight of a labeler's prior reliability, in votes. Labelers are always assumed to be better than chance.
_PRIOR_WEIGHT = 10
_RELIABILITY_RANGE = (0.65, 0.99)
# The prior probability that a span is PII, and the probability assigned to a span with no votes.
_CLASS_PRIOR = 0.4
_UNSUPPORTED_PROBABILITY = 0.1
_L2_PENALTY = 0.01
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


class SpanClassifier(NamedTuple):
    """A logistic regression on a span's votes and traits, plus the reliabilities used to derive its training labels."""

    reliabilities: list[float]
    vote_weights: list[float]
    silence_weight: float
    trait_weights: dict[str, float]


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior_reliabilities: np.ndarray
) -> np.ndarray:
    """Estimate the accuracy of each labeler (column) when it does not abstain, using expectation-maximization."""
    reliabilities = prior_reliabilities
    # Ignore single-vote patterns: they fit any reliability and would only slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(_MAX_ITERATIONS):
        pii_probs = posteriors(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        estimate = (expected_correct + _PRIOR_WEIGHT * prior_reliabilities) / (
            counts @ (votes != 0) + _PRIOR_WEIGHT
        )
        reliabilities, previous = estimate.clip(*_RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that a span is PII for each row of votes, assuming independent labeler errors."""
    return np.where(
        votes.any(axis=1),
        _sigmoid(votes @ _logit(reliabilities) + _logit(_CLASS_PRIOR)),
        _UNSUPPORTED_PROBABILITY,
    )


def train_classifier(
    votes: np.ndarray,
    traits: Sequence[Sequence[str]],
    counts: np.ndarray,
    prior_reliabilities: np.ndarray,
) -> SpanClassifier:
    """Fit the final classifier to the posteriors using Newton's method."""
    reliabilities = estimate_reliabilities(votes, counts, prior_reliabilities)
    labels = posteriors(votes, reliabilities)
    trait_names = sorted({trait for row in traits for trait in row})
    trait_matrix = np.array(
        [[name in row for name in trait_names] for row in traits]
    ).reshape(len(traits), len(trait_names))
    features = np.column_stack([votes, ~votes.any(axis=1), trait_matrix]).astype(float)
    # Log-scale the counts so that very frequent boilerplate patterns do not dominate the rare ones.
    sample_weights = np.log1p(counts)
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + _L2_PENALTY * weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
        if np.abs(gradient).max() < _TOLERANCE:
            break
    vote_weights, (abstain_weight, *trait_weights) = (
        weights[: votes.shape[1]].tolist(),
        weights[votes.shape[1] :].tolist(),
    )
    return SpanClassifier(
        reliabilities.tolist(),
        vote_weights,
        abstain_weight,
        dict(zip(trait_names, trait_weights)),
    )


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2

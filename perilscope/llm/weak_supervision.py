"""Train a classifier from the votes of noisy labelers instead of ground-truth labels.

Spark aggregates the candidates into a count per combination of votes and features. The number of
combinations is bounded by the labelers and features, not the data size, and the counts are
sufficient statistics for both models:

1. Expectation-maximisation estimates each labeler's reliability from its agreement with the others
   (Dawid and Skene, 1979), along with the probability that each candidate is a true positive.
2. A logistic regression on the votes and features is fitted to those soft labels.

The classifier is applied as a column expression, so no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

# Probability that a candidate is positive when every labeler abstains.
CLASS_PRIOR = 0.2

# Weight of a labeler's prior reliability, as a pseudo-count of votes.
_PRIOR_VOTES = 20
_RELIABILITY_BOUNDS = 0.5, 0.99
_L2_PENALTY = 5.0
_NUM_ITERATIONS = 200


@dataclass(frozen=True)
class WeakClassifier:
    """Each labeler's accuracy when it does not abstain, and the final classifier's weights by column."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    bias: float

    def probability(self) -> Column:
        """Return a column with the probability that each row's candidate is positive."""
        logit = sum(
            (
                col(name).cast("double") * weight
                for name, weight in self.weights.items()
            ),
            lit(self.bias),
        )
        return 1 / (1 + exp(-logit))


def train_weak_classifier(
    candidates: DataFrame,
    labeler_priors: Mapping[str, float],
    feature_cols: Sequence[str],
) -> WeakClassifier:
    """Fit the label model and final classifier on all candidates. Empty input falls back to the priors.

    Args:
        candidates: DataFrame with the columns below and `known`, the ground truth or null if unknown.
        labeler_priors: Prior reliability per vote column. Votes are 1 (positive), -1 (negative) or 0 (abstain).
        feature_cols: Boolean columns used only by the final classifier.
    """
    input_cols = [*labeler_priors, *feature_cols]
    pattern_counts = candidates.groupBy(
        *input_cols, expr("coalesce(int(known), -1)")
    ).count()
    matrix = np.array(sorted(pattern_counts.collect()), float).reshape(
        -1, len(input_cols) + 2
    )
    votes = matrix[:, : len(labeler_priors)]
    known_labels = matrix[:, -2]
    counts = matrix[:, -1]

    reliabilities, soft_labels = _estimate_reliabilities(
        votes, known_labels, counts, np.array(list(labeler_priors.values()))
    )
    prior_weights = np.concatenate(
        [_logit(reliabilities), np.zeros(len(feature_cols)), [_logit(CLASS_PRIOR)]]
    )
    *weights, bias = _fit_logistic(
        np.column_stack([matrix[:, :-2], np.ones(len(matrix))]),
        soft_labels,
        counts,
        prior_weights,
    ).tolist()
    return WeakClassifier(
        dict(zip(labeler_priors, reliabilities.tolist(), strict=True)),
        dict(zip(input_cols, weights, strict=True)),
        bias,
    )


def _estimate_reliabilities(
    votes: np.ndarray, known_labels: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    reliabilities = priors
    total_votes = counts @ (votes != 0)
    for _ in range(_NUM_ITERATIONS):
        soft_labels = np.where(
            known_labels < 0,
            _sigmoid(_logit(CLASS_PRIOR) + votes @ _logit(reliabilities)),
            known_labels,
        )
        correct_votes = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        reliabilities = np.clip(
            (correct_votes + _PRIOR_VOTES * priors) / (total_votes + _PRIOR_VOTES),
            *_RELIABILITY_BOUNDS
        )
    return reliabilities, soft_labels


def _fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards `prior_weights`.

    Updates use an upper bound on the Hessian, so they never overshoot.
    """
    inverse_hessian_bound = np.linalg.inv(
        (features.T * counts) @ features / 4 + _L2_PENALTY * np.eye(len(prior_weights))
    )
    weights = prior_weights
    for _ in range(_NUM_ITERATIONS):
        gradient = features.T @ (
            counts * (soft_labels - _sigmoid(features @ weights))
        ) - _L2_PENALTY * (weights - prior_weights)
        weights = weights + inverse_hessian_bound @ gradient
    return weights


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(logit):
    return 1 / (1 + np.exp(-logit))

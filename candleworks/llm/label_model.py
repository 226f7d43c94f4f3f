"""Label model for labelers of unknown reliability, fitted by expectation-maximisation.

See Raykar et al., "Learning from crowds", 2010. Each row's true label is latent. A logistic classifier predicts it from
the row's features, and each labeler has its own probability of voting correctly. Both are fitted jointly.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, lit, zip_with

# Prior on each labeler's reliability: the number of pseudo-votes and the fraction of them that are correct.
_PRIOR_VOTES = 20
_PRIOR_RELIABILITY = 0.85

# Reliabilities are clipped to this range, so no labeler is treated as perfect or worse than chance.
_RELIABILITY_LIMITS = (0.5, 0.98)

# L2 penalty on feature weights: a constant term, plus a per-row term so that features never outweigh the votes.
_FIXED_PENALTY = 5.0
_PENALTY_PER_ROW = 0.05


@dataclass(frozen=True)
class LabelModel:
    """Fitted labeler `reliabilities` and classifier feature `weights`."""

    reliabilities: tuple[float, ...]
    weights: tuple[float, ...]

    def probability(self, votes: Column, features: Column | None = None) -> Column:
        """Return the posterior probability of a positive label given a row's votes and, optionally, its features."""
        log_odds = _weighted_sum(
            votes,
            [
                math.log(reliability / (1 - reliability))
                for reliability in self.reliabilities
            ],
        )
        if features is not None:
            log_odds += _weighted_sum(features, list(self.weights))
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    df: DataFrame, n_labelers: int, n_features: int, iterations: int = 50
) -> LabelModel:
    """Fit a label model on the array columns `votes` (1, -1, or 0 to abstain) and `features` (1 or 0).

    The arrays must have lengths `n_labelers` and `n_features`. Only the row count of each distinct pattern of votes and
    features is needed, so the data collected to the driver is bounded by those lengths regardless of input size.
    """
    patterns = sorted(df.groupBy("votes", "features").count().collect())
    table = np.array(
        [[*votes, *features, count] for votes, features, count in patterns], float
    )
    votes, features, counts = np.hsplit(
        table.reshape(-1, n_labelers + n_features + 1), [n_labelers, -1]
    )
    penalty = _FIXED_PENALTY + _PENALTY_PER_ROW * counts.sum()
    reliabilities = np.full(n_labelers, _PRIOR_RELIABILITY)
    weights = np.zeros(n_features)
    for _ in range(iterations):
        predicted = _sigmoid(features @ weights)
        posterior = _sigmoid(
            features @ weights + votes @ np.log(reliabilities / (1 - reliabilities))
        )

        agreement = (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        correct_votes = (counts * agreement).sum(
            axis=0
        ) + _PRIOR_VOTES * _PRIOR_RELIABILITY
        total_votes = (counts * np.abs(votes)).sum(axis=0) + _PRIOR_VOTES
        reliabilities = np.clip(correct_votes / total_votes, *_RELIABILITY_LIMITS)

        gradient = (counts * (posterior - predicted) * features).sum(
            axis=0
        ) - penalty * weights
        neg_hessian = (
            counts * predicted * (1 - predicted) * features
        ).T @ features + penalty * np.eye(n_features)
        weights = weights + np.linalg.solve(neg_hessian, gradient)
    return LabelModel(tuple(reliabilities.tolist()), tuple(weights.tolist()))


def _weighted_sum(values: Column, weights: list[float]) -> Column:
    terms = zip_with(values, lit(weights), lambda value, weight: value * weight)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds[:, None]))

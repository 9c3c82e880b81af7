"""Train a classifier with weak supervision from noisy labelers (Dawid and Skene 1979; Ratner et al. 2016).

Labelers vote for or against an example, or abstain. For each kind of example, expectation-maximisation (EM) estimates
each labeler's class-conditional vote probabilities and the posterior probability that each example is positive.
A logistic regression model is then trained on these soft labels, and can use features that no labeler considers.

EM treats examples with identical votes as interchangeable. Spark therefore aggregates all examples into vote pattern
counts, and EM iterates over that table, whose size depends only on the number of kinds and labelers.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.llm.corpus import large_literal, materialize

AGAINST, ABSTAIN, FOR = VOTES = (-1, 0, 1)
N_FEATURE_SLOTS = 1 << 14
MAX_TRAINING_ROWS = 50_000

# Priors for a labeler's vote probabilities on negative and positive examples, and for the positive class rate.
_PRIOR_VOTE_PROBS = np.array([[0.45, 0.50, 0.05], [0.02, 0.48, 0.50]])
_PRIOR_POSITIVE_RATE = 0.3
# Strength of the priors, as a pseudo-count of examples.
_PRIOR_EXAMPLES = 10
_MAX_EM_STEPS, _SETTLED = 500, 1e-10
_L2_PENALTY, _DESCENT_STEPS = 0.5, 200


@dataclass(frozen=True)
class LabelModel:
    """Label model for one kind: the positive rate (``share``) and vote probabilities by labeler and class (``rates``)."""

    share: float
    rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, is_certain: np.ndarray
    ) -> "LabelModel":
        """Run expectation-maximisation on the patterns in ``votes``, weighted by ``counts``.

        ``is_certain`` marks known positives, which inform the vote probabilities but not the positive rate.
        """
        one_hot_votes = (votes[..., None] == VOTES).astype(float)
        always_abstains = (votes == ABSTAIN).all(axis=0)
        model = cls(
            _PRIOR_POSITIVE_RATE, np.tile(_PRIOR_VOTE_PROBS, (votes.shape[1], 1, 1))
        )
        for _ in range(_MAX_EM_STEPS):
            posteriors = np.where(is_certain, 1.0, model.posterior(votes))
            expected_counts = np.einsum(
                "tp,plv->ltv",
                np.stack([1 - posteriors, posteriors]) * counts,
                one_hot_votes,
            )
            expected_counts += _PRIOR_EXAMPLES * _PRIOR_VOTE_PROBS
            expected_counts[always_abstains] = 1.0
            unlabeled_counts = counts * ~is_certain
            positive_rate = (
                unlabeled_counts @ posteriors + _PRIOR_EXAMPLES * _PRIOR_POSITIVE_RATE
            ) / (unlabeled_counts.sum() + _PRIOR_EXAMPLES)
            prev_model = model
            model = cls(
                positive_rate,
                expected_counts / expected_counts.sum(axis=2, keepdims=True),
            )
            if (
                max(
                    abs(positive_rate - prev_model.share),
                    np.abs(model.rates - prev_model.rates).max(),
                )
                < _SETTLED
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(positive) for each vote pattern. Patterns with no ``FOR`` vote get 0 to prevent label switching."""
        log_likelihood_ratios = np.log(self.rates[:, 1] / self.rates[:, 0])[
            np.arange(votes.shape[1]), votes - AGAINST
        ]
        return _sigmoid(
            np.log(self.share / (1 - self.share)) + log_likelihood_ratios.sum(axis=1)
        ) * (votes == FOR).any(axis=1)

    def reliabilities(self) -> np.ndarray:
        """Return each labeler's estimated accuracy excluding abstentions, or 0.5 if it always abstains."""
        (true_neg, _, false_pos), (false_neg, _, true_pos) = (
            class_prior * self.rates[:, label].T
            for label, class_prior in enumerate((1 - self.share, self.share))
        )
        return (true_neg + true_pos) / (true_neg + true_pos + false_neg + false_pos)


@dataclass(frozen=True)
class WeakClassifier:
    """A label model per kind and a classifier weight for each of the ``N_FEATURE_SLOTS`` hash buckets."""

    label_models: dict[int, LabelModel]
    weights: np.ndarray

    def probability(self, features: Column) -> Column:
        """Return P(positive) given the hashed ``features``, or the prior if none of them were seen in training."""
        weights = large_literal(self.weights.round(9).tolist(), "array<double>")
        log_odds = F.aggregate(
            features,
            F.lit(_prior_log_odds()),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + F.exp(-log_odds))


def hash_feature(*parts: Column) -> Column:
    """Hash the combination of ``parts`` to a feature bucket index."""
    return F.pmod(F.xxhash64(*parts), F.lit(N_FEATURE_SLOTS)).cast("int")


def fit(
    examples: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> WeakClassifier:
    """Train on ``examples`` with columns ``kind``, ``is_certain``, ``votes`` and fixed-length ``features``.

    The label models are fitted on all examples. The classifier is trained on the ``max_training_rows`` most frequent
    distinct examples, weighted by count, with ties broken by hash.
    """
    pattern_cols = ["kind", "is_certain", "votes"]
    example_counts = materialize(
        examples.groupBy(*pattern_cols, "features").count(), "weak-examples"
    )
    patterns = sorted(
        example_counts.groupBy(*pattern_cols).agg(F.sum("count")).collect()
    )
    if not patterns:
        return WeakClassifier({}, np.zeros(N_FEATURE_SLOTS))
    kinds, is_certain, votes, counts = map(np.array, zip(*patterns))
    kind_masks = {kind: kinds == kind for kind in set(kinds.tolist())}
    models = {
        kind: LabelModel.fit(votes[mask], counts[mask], is_certain[mask])
        for kind, mask in kind_masks.items()
    }

    sample = (
        example_counts.orderBy(F.desc("count"), F.xxhash64(*pattern_cols, "features"))
        .limit(max_training_rows)
        .collect()
    )
    kinds, is_certain, votes, features, counts = map(np.array, zip(*sample))
    targets = np.ones(len(sample))
    for kind, model in models.items():
        mask = (kinds == kind) & ~is_certain
        targets[mask] = model.posterior(votes[mask])
    return WeakClassifier(models, _fit_logistic_regression(features, targets, counts))


def _prior_log_odds() -> float:
    return float(np.log(_PRIOR_POSITIVE_RATE / (1 - _PRIOR_POSITIVE_RATE)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Minimise L2-regularised cross-entropy with Nesterov's method, preconditioned by per-bucket curvature bounds."""
    features_per_row = features.shape[1]

    def sum_by_bucket(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), values.repeat(features_per_row), N_FEATURE_SLOTS
        )

    curvature = sum_by_bucket(counts * features_per_row / 4) + _L2_PENALTY
    weights = lookahead = np.zeros(N_FEATURE_SLOTS)
    for step in range(_DESCENT_STEPS):
        errors = _sigmoid(_prior_log_odds() + lookahead[features].sum(axis=1)) - targets
        prev_weights = weights
        weights = (
            lookahead
            - (sum_by_bucket(counts * errors) + _L2_PENALTY * lookahead) / curvature
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights

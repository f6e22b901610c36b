"""Logistic regression that predicts whether two records match, using only their agreement and missing-value masks."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.learning.verdicts import PAIR_KEY, filter_labeled_reviews
from phonolink.runtime import create_local_table

PATTERN_COLUMNS = ["agreement", "gaps"]
NUM_FOLDS = 10

# Limits the training rows (counts by fold, pattern and label) collected to the driver, keeping the most frequent.
# Nothing is dropped with up to seven attributes, or with at most this many labelled reviews.
MAX_PATTERN_COUNT_ROWS = 100_000

# Ridge penalties. With few labels, the model falls back to the number of agreeing attributes.
_COUNT_PENALTY = 0.05
_ATTRIBUTE_PENALTY = 1.0
_INTERACTION_PENALTY = 4.0

_MAX_NEWTON_STEPS = 200


def _build_design_matrix(
    patterns: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix for the ``(agreement, gaps)`` patterns and the ridge penalty for each feature."""
    agreement_bits, missing_bits = (
        masks[:, None] >> np.arange(width) & 1 for masks in patterns.T
    )
    n_agree = agreement_bits.sum(axis=1, keepdims=True)
    feature_groups = [
        (np.ones_like(n_agree), _COUNT_PENALTY),
        (n_agree - width / 2, _COUNT_PENALTY),
        (
            np.hstack([agreement_bits, missing_bits, n_agree > np.arange(1, width)]),
            _ATTRIBUTE_PENALTY,
        ),
        *[
            (agreement_bits[:, [i]] * agreement_bits[:, [j]], _INTERACTION_PENALTY)
            for i, j in combinations(range(width), 2)
        ],
    ]
    penalties = [
        penalty for columns, penalty in feature_groups for _ in range(columns.shape[1])
    ]
    return np.hstack([columns for columns, _ in feature_groups]).astype(
        float
    ), np.array(penalties)


def _match_probability(width: int) -> Column:
    """Compute a pair's match probability from its pattern and a ``weights`` column in ``_build_design_matrix`` order."""
    agreement_bits, missing_bits = (
        [f"bit_get({mask}, {position})" for position in range(width)]
        for mask in PATTERN_COLUMNS
    )
    features = [
        "1",
        f"(bit_count(agreement) - {width / 2}D)",
        *agreement_bits,
        *missing_bits,
    ]
    features += [f"int(bit_count(agreement) > {count})" for count in range(1, width)]
    features += [
        f"{bit_a} * {bit_b}" for bit_a, bit_b in combinations(agreement_bits, 2)
    ]
    log_odds = " + ".join(
        f"weights[{i}] * {feature}" for i, feature in enumerate(features)
    )
    return F.expr(f"1 / (1 + exp(-({log_odds})))")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Tally:
    """Counts of match (``matches``) and non-match (``others``) labels for each observed comparison pattern."""

    width: int
    patterns: np.ndarray
    matches: np.ndarray
    others: np.ndarray

    @classmethod
    def by_fold(
        cls,
        reviews_df: DataFrame,
        width: int,
        fold: Column,
        n_folds: int,
        max_rows: int = MAX_PATTERN_COUNT_ROWS,
    ) -> list["Tally"]:
        """Count labelled reviews by pattern and return one tally per fold. All tallies share the same patterns."""
        group_cols = [*PATTERN_COLUMNS, "fold", "is_match"]
        counts_df = (
            filter_labeled_reviews(reviews_df)
            .withColumn("fold", fold)
            .groupBy(group_cols)
            .count()
        )
        rows = np.array(
            counts_df.orderBy(F.desc("count"), *group_cols).take(max_rows), np.int64
        ).reshape(-1, 5)
        patterns, pattern_idx = np.unique(rows[:, :2], axis=0, return_inverse=True)
        counts = np.zeros((n_folds, 2, len(patterns)))
        counts[rows[:, 2], rows[:, 3], pattern_idx] = rows[:, 4]
        return [
            cls(width, patterns, matches, non_matches)
            for non_matches, matches in counts
        ]

    @classmethod
    def of(cls, reviews_df: DataFrame, width: int) -> "Tally":
        """Count all labelled reviews by pattern, without splitting them into folds."""
        return cls.by_fold(reviews_df, width, F.lit(0), 1)[0]

    @classmethod
    def merged(cls, tallies: Sequence["Tally"]) -> "Tally":
        """Sum tallies that share the same patterns."""
        matches = sum(tally.matches for tally in tallies)
        non_matches = sum(tally.others for tally in tallies)
        return cls(tallies[0].width, tallies[0].patterns, matches, non_matches)


@dataclass(frozen=True)
class MatchModel:
    """Logistic regression weights for the log odds of a match, and their precision (inverse covariance) matrix."""

    width: int
    weights: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, tally: Tally) -> "MatchModel":
        """Fit a ridge logistic regression using damped Newton steps. The result is deterministic for a given tally."""
        features, penalties = _build_design_matrix(tally.patterns, tally.width)
        totals = tally.matches + tally.others
        weights = np.zeros(len(penalties))
        for _ in range(_MAX_NEWTON_STEPS):
            probs = _sigmoid(features @ weights)
            precision = features.T * (
                totals * probs * (1 - probs)
            ) @ features + np.diag(penalties)
            step = np.linalg.solve(
                precision,
                features.T @ (tally.matches - totals * probs) - penalties * weights,
            )
            weights += step / max(1.0, np.abs(features @ step).max(initial=0) / 2)
            if np.abs(step).max() < 1e-9:
                break
        return cls(tally.width, weights, precision)

    def features(self, patterns: np.ndarray) -> np.ndarray:
        """Return the feature matrix, with one row per pattern."""
        return _build_design_matrix(patterns, self.width)[0]

    def chances(self, patterns: np.ndarray) -> np.ndarray:
        """Return the predicted match probability for each pattern."""
        return _sigmoid(self.features(patterns) @ self.weights)

    def tuned_for_f1(self, tally: Tally) -> "MatchModel":
        """Return a model with the smallest intercept shift that makes 0.5 the F1-optimal threshold on ``tally``."""
        observed_idx = np.flatnonzero(tally.matches + tally.others)
        if not tally.matches.any():
            return self
        log_odds = self.features(tally.patterns) @ self.weights
        order = observed_idx[np.argsort(-log_odds[observed_idx], kind="stable")]
        true_positives = np.cumsum(tally.matches[order])
        false_positives = np.cumsum(tally.others[order])
        best_idx = int(
            np.argmax(
                true_positives / (true_positives + false_positives + true_positives[-1])
            )
        )
        min_accepted = log_odds[order[best_idx]]
        max_rejected = (
            log_odds[order[best_idx + 1]] if best_idx + 1 < len(order) else -np.inf
        )
        threshold = np.clip(0.0, max_rejected + 1e-6, min_accepted - 1e-6)
        return MatchModel(
            self.width,
            np.append(self.weights[0] - threshold, self.weights[1:]),
            self.precision,
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame of ``width, weights``, the format used for storage and scoring."""
        return create_local_table(
            spark,
            [(self.width, self.weights.tolist())],
            "width int, weights array<double>",
        )


def with_match_scores(pairs_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``match_score`` to compared pairs, inlining the weights as a literal to avoid a join."""
    width, weights = model_df.first()
    return (
        pairs_df.withColumn("weights", F.lit(weights))
        .withColumn("match_score", _match_probability(width))
        .drop("weights")
    )


def area_under_roc(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> float | None:
    """Compute ROC AUC from class counts per score, counting ties as half. Returns ``None`` if either class is empty."""
    if not positives.any() or not negatives.any():
        return None
    _, score_rank = np.unique(scores, return_inverse=True)
    positives = np.bincount(score_rank, positives)
    negatives = np.bincount(score_rank, negatives)
    return float(
        positives
        @ (np.cumsum(negatives) - negatives / 2)
        / (positives.sum() * negatives.sum())
    )


def cross_validate(reviews_df: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Score each review out of fold, using a model that was not trained on any label for its pair.

    Returns the reviews with their ``match_score``, and a single row of metrics comparing the model with a
    baseline that counts agreeing attributes.
    """
    spark = reviews_df.sparkSession
    fold = F.pmod(F.xxhash64(*PAIR_KEY), F.lit(NUM_FOLDS)).cast("int")
    tallies = Tally.by_fold(reviews_df, width, fold, NUM_FOLDS)
    models = [
        MatchModel.fit(Tally.merged(tallies[:holdout] + tallies[holdout + 1 :]))
        for holdout in range(NUM_FOLDS)
    ]
    weights_df = create_local_table(
        spark,
        enumerate(model.weights.tolist() for model in models),
        "fold int, weights array<double>",
    )
    joined_df = reviews_df.withColumn("fold", fold).join(
        F.broadcast(weights_df), "fold"
    )
    scored_df = joined_df.withColumn("match_score", _match_probability(width)).drop(
        "fold", "weights"
    )

    patterns = tallies[0].patterns
    holdout_scores = np.concatenate([model.chances(patterns) for model in models])
    matches = np.concatenate([t.matches for t in tallies])
    non_matches = np.concatenate([t.others for t in tallies])
    n_agree = np.tile(np.bitwise_count(patterns[:, 0]), NUM_FOLDS)
    metrics = (
        int(matches.sum() + non_matches.sum()),
        int(
            matches[holdout_scores < 0.5].sum()
            + non_matches[holdout_scores >= 0.5].sum()
        ),
        area_under_roc(holdout_scores, matches, non_matches),
        area_under_roc(n_agree, matches, non_matches),
    )
    schema = "n_decided long, n_contradicted long, model_auc double, count_auc double"
    return scored_df, create_local_table(spark, [metrics], schema)

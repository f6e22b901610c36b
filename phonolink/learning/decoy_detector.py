"""A privacy attack that data owners can run on their own tables to detect decoys without using IDs as features."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, is_decoy, is_present
from phonolink.model import ID, NAME_ATTRIBUTES, ROW_NO
from phonolink.operators.decoys import DECOY_DIGITS, DECOY_LETTERS
from phonolink.operators.privacy import IMPOSSIBLE_CODE, build_digest_lookup
from phonolink.operators.records import unpivot_attributes
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import create_local_table, materialize

NUM_FOLDS = 10
LEVELS_PER_DOUBLING = 3

# Value kinds: not a decoy code (0), a decoy code that real rows can also have (1), or a decoy-only code (2).
_NUM_VALUE_KINDS = 3
_SMOOTHING = 1.0


def _with_features(published_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``evidence``, an array with one feature per column that encodes the value's kind and log-frequency bucket."""
    decoy_codes_df = build_digest_lookup(
        published_df.sparkSession, DECOY_LETTERS, DECOY_DIGITS
    ).select(
        F.xxhash64("digest").alias("value"),
        (F.col("code").rlike(IMPOSSIBLE_CODE).cast("int") + 1).alias("kind"),
    )
    hashed_df = published_df.withColumns(
        {name: F.xxhash64(cell(name)) for name in columns}
    )
    frequency_bucket = (F.log2("count") * LEVELS_PER_DOUBLING).cast("int")
    value_features_df = materialize(
        unpivot_attributes(hashed_df, columns)
        .groupBy("attribute", "value")
        .count()
        .join(F.broadcast(decoy_codes_df), "value", "left")
        .select(
            "attribute",
            "value",
            (frequency_bucket * _NUM_VALUE_KINDS + F.coalesce("kind", F.lit(0))).alias(
                "evidence"
            ),
        )
    )
    for position, name in enumerate(columns):
        lookup_df = (
            value_features_df.filter(F.col("attribute") == name)
            .drop("attribute")
            .toDF(name, f"evidence_{position}")
        )
        hashed_df = skew_safe_lookup(hashed_df, lookup_df, [name])
    return hashed_df.withColumn(
        "evidence",
        F.array(*[f"evidence_{position}" for position in range(len(columns))]),
    )


def score_decoys(
    published_df: DataFrame, columns: Sequence[str] = NAME_ATTRIBUTES
) -> DataFrame:
    """Return the ``is_decoy`` label and the predicted decoy probability ``decoy_score`` for each row with an ID.

    Decoy values are sampled independently, so the model is naive Bayes. Each row is scored by a model trained
    on the other folds; rows with identical values share a fold to prevent label leakage from duplicates.
    """
    labeled_df = materialize(
        _with_features(published_df, columns)
        .filter(is_present(ID))
        .select(
            ROW_NO,
            is_decoy().alias("is_decoy"),
            F.pmod(F.xxhash64(*map(cell, columns)), F.lit(NUM_FOLDS))
            .cast("int")
            .alias("fold"),
            "evidence",
        )
    )
    exploded_df = labeled_df.select(
        "fold", F.col("is_decoy").cast("int"), F.posexplode("evidence")
    )
    count_rows = exploded_df.groupBy(exploded_df.columns).count().collect()
    counts = np.zeros(
        (
            NUM_FOLDS,
            2,
            len(columns),
            max((row.col for row in count_rows), default=0) + 1,
        )
    )
    for *index, count in count_rows:
        counts[tuple(index)] = count

    models = [
        (fold, *_fit_naive_bayes(*(counts.sum(axis=0) - counts[fold])))
        for fold in range(NUM_FOLDS)
    ]
    models_df = create_local_table(
        labeled_df.sparkSession,
        models,
        "fold int, prior double, weights array<array<double>>",
    )
    log_odds = F.col("prior") + sum(
        F.expr(f"weights[{i}][evidence[{i}]]") for i in range(len(columns))
    )
    score = 1 / (1 + F.exp(-log_odds))
    return labeled_df.join(F.broadcast(models_df), "fold").select(
        ROW_NO, "is_decoy", score.alias("decoy_score")
    )


def _fit_naive_bayes(
    real_counts: np.ndarray, decoy_counts: np.ndarray
) -> tuple[float, list[list[float]]]:
    """Return the prior log odds and each column's log-likelihood ratios. Unseen feature values get zero weight."""
    prior_odds = (decoy_counts[0].sum() + 1) / (real_counts[0].sum() + 1)
    prior_prob = prior_odds / (1 + prior_odds)
    likelihood_ratios = (
        (decoy_counts + _SMOOTHING * prior_prob)
        / (real_counts + _SMOOTHING * (1 - prior_prob))
        / prior_odds
    )
    return math.log(prior_odds), np.log(likelihood_ratios).tolist()

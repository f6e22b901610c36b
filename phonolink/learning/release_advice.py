"""Recommend which attributes to publish and how many decoy records to add."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonolink.functions.cells import is_usable
from phonolink.learning.verdicts import compare_reviewed_pairs, filter_labeled_reviews
from phonolink.model import ATTRIBUTES
from phonolink.operators.decoys import validate_noise
from phonolink.operators.key_counts import compute_key_overlaps, mask_to_attributes
from phonolink.operators.linking import group_by_signature, union_signed_rows
from phonolink.runtime import create_local_table, run_concurrently

NOISE_LEVELS = (0, 10, 20, 50, 100)


def recommend_settings(
    left: DataFrame,
    right: DataFrame,
    reviews: DataFrame,
    noise_levels: Sequence[int] = NOISE_LEVELS,
    risk_weight: float = 0.5,
    volume_weight: float = 0.25,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Rank every attribute subset and noise level for the left data owner; ``setting_rank`` 1 is recommended.

    Assumes masked IDs and realistic decoys, since distinguishable decoys provide no protection.

    - ``link_recall``: the fraction of reviewer-labeled matches that agree on the attributes.
    - ``link_precision``: the matches found, divided by all pairs produced by the full tables and the expected
      decoys. Reviewed pairs are a biased sample, so their labels are only used to estimate the number of
      true matches from the full key's pair count.
    - ``disclosure_risk``: the probability that an attacker who knows everyone's codes re-identifies
      a published row: distinct keys divided by rows, including decoys.
    - ``utility``: F1, minus ``risk_weight`` times the risk, minus ``volume_weight`` times the added volume.
    """
    for noise in noise_levels:
        validate_noise(noise)
    usable_dfs = [records.filter(is_usable(attributes)) for records in (left, right)]
    subset_metrics = _evaluate_attribute_subsets(*usable_dfs, reviews, attributes)
    f1 = F.expr(
        "coalesce(try_divide(2 * link_precision * link_recall, link_precision + link_recall), 0)"
    )
    cost = risk_weight * F.col("disclosure_risk") + volume_weight * F.col("noise") / 100
    settings = (
        subset_metrics.withColumn("noise", F.explode(F.lit(list(noise_levels))))
        .withColumn("n_decoy_pairs", F.expr("n_chance_pairs * noise / 100"))
        .withColumn(
            "link_precision",
            F.expr("coalesce(try_divide(n_found, n_pairs + n_decoy_pairs), 0)"),
        )
        .withColumn("f1", f1)
        .withColumn("disclosure_risk", F.expr("keys_per_record / (1 + noise / 100)"))
        .withColumn("utility", F.col("f1") - cost)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("utility"), "noise", "link_on"))
    return settings.select(
        rank.alias("setting_rank"),
        "link_on",
        "noise",
        "n_pairs",
        "n_decoy_pairs",
        "link_precision",
        "link_recall",
        "f1",
        "disclosure_risk",
        "utility",
    )


def _evaluate_attribute_subsets(
    left: DataFrame, right: DataFrame, reviews: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one row of metrics per attribute subset, computed from per-mask aggregates of the usable records."""
    spark = left.sparkSession
    n_attributes = len(attributes)
    full_mask = (1 << n_attributes) - 1
    summaries = [
        compute_key_overlaps(
            group_by_signature(union_signed_rows(left, right, attributes)), n_attributes
        ),
        compare_reviewed_pairs(filter_labeled_reviews(reviews), left, right, attributes)
        .groupBy("agreement", "is_match")
        .count(),
        left.groupBy().count(),
        right.groupBy().count(),
    ]
    overlaps, verdict_counts, [(n_left,)], [(n_right,)] = run_concurrently(
        spark, DataFrame.collect, summaries
    )
    pair_counts = {overlap.mask: float(overlap.n_pairs) for overlap in overlaps}
    total_pairs = max(n_left * n_right, 1)

    def count_verdicts(mask: int, verdict: bool) -> int:
        return sum(
            n
            for agreement, is_match, n in verdict_counts
            if is_match == verdict and agreement & mask == mask
        )

    def estimate_recall(mask: int) -> float:
        return (count_verdicts(mask, True) + 1) / (count_verdicts(0, True) + 1)

    def estimate_chance_pairs(mask: int) -> float:
        return total_pairs * math.prod(
            pair_counts[1 << bit] / total_pairs
            for bit in range(n_attributes)
            if mask >> bit & 1
        )

    full_key_precision = (count_verdicts(full_mask, True) + 1) / (
        count_verdicts(full_mask, True) + count_verdicts(full_mask, False) + 1
    )
    n_matches = pair_counts[full_mask] * full_key_precision / estimate_recall(full_mask)
    rows = [
        (
            ",".join(mask_to_attributes(overlap.mask, attributes)),
            pair_counts[overlap.mask],
            min(pair_counts[overlap.mask], n_matches * estimate_recall(overlap.mask)),
            estimate_chance_pairs(overlap.mask),
            estimate_recall(overlap.mask),
            overlap.n_a_keys / max(n_left, 1),
        )
        for overlap in overlaps
    ]
    metric_columns = (
        "n_pairs",
        "n_found",
        "n_chance_pairs",
        "link_recall",
        "keys_per_record",
    )
    return create_local_table(
        spark,
        rows,
        ", ".join(["link_on string", *[f"{name} double" for name in metric_columns]]),
    )

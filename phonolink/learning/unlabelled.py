"""Unsupervised estimation of agreement rates among matches and non-matches."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from phonolink.model import ATTRIBUTES
from phonolink.operators.key_counts import compute_key_overlaps
from phonolink.operators.linking import group_by_signature, union_signed_rows
from phonolink.runtime import create_local_table

# Initial EM parameters, and the margin that keeps rates away from 0 and 1.
INITIAL_MATCH_SHARE = 0.01
INITIAL_MATCH_RATE = 0.9
INITIAL_NON_MATCH_RATE = 0.1
RATE_EPSILON = 0.000001


def count_agreement_patterns(
    left: DataFrame,
    right: DataFrame,
    blocked_on: str,
    attributes: Sequence[str] = ATTRIBUTES,
) -> dict[int, int]:
    """Count the pairs that agree on ``blocked_on`` by agreement mask, without generating the pairs.

    Key frequencies give the number of pairs that agree on at least the attributes in a mask. Subtracting
    the superset counts, one attribute at a time (inclusion-exclusion), gives the count for exactly that mask.
    """
    n_attributes = len(attributes)
    groups = group_by_signature(union_signed_rows(left, right, attributes))
    overlaps = compute_key_overlaps(
        groups, n_attributes, required=1 << attributes.index(blocked_on)
    )
    counts = {
        mask: int(n_pairs)
        for mask, n_pairs in sorted(overlaps.select("mask", "n_pairs").collect())
    }
    for bit in (1 << position for position in range(n_attributes)):
        for mask in counts:
            if not mask & bit:
                counts[mask] -= counts[mask | bit]
    return counts


def estimate_weights(
    left: DataFrame,
    right: DataFrame,
    blocked_on: str,
    iterations: int,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Fit a match/non-match mixture with conditionally independent attributes by expectation-maximization (EM).

    Uses all pairs of usable records that agree on ``blocked_on``, and returns one row per remaining attribute.
    """
    schema = "attribute string, m_prob double, u_prob double, match_share double, n_pairs long"
    counts = count_agreement_patterns(left, right, blocked_on, attributes)
    n_pairs = sum(counts.values())
    if n_pairs == 0:
        return create_local_table(left.sparkSession, [], schema)

    names = [name for name in attributes if name != blocked_on]
    patterns = np.array(
        [[mask >> attributes.index(name) & 1 for name in names] for mask in counts],
        dtype=float,
    )
    weights = np.array(list(counts.values()), dtype=float)
    priors = np.array([INITIAL_MATCH_SHARE, 1 - INITIAL_MATCH_SHARE])
    rates = np.array(
        [[INITIAL_MATCH_RATE] * len(names), [INITIAL_NON_MATCH_RATE] * len(names)]
    )
    for _ in range(iterations):
        joint = priors[:, None] * np.where(
            patterns, rates[:, None], 1 - rates[:, None]
        ).prod(axis=2)
        expected_counts = weights * joint / joint.sum(axis=0)
        priors = expected_counts.sum(axis=1) / n_pairs
        rates = np.clip(
            expected_counts @ patterns / expected_counts.sum(axis=1, keepdims=True),
            RATE_EPSILON,
            1 - RATE_EPSILON,
        )
    rows = [
        (name, m_prob, u_prob, priors[0], n_pairs)
        for name, m_prob, u_prob in zip(names, *rates)
    ]
    return create_local_table(left.sparkSession, rows, schema)

"""Select record pairs for clerical review."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonolink.functions.cells import is_usable
from phonolink.learning.match_model import PATTERN_COLUMNS, MatchModel
from phonolink.learning.verdicts import PAIR_KEY, filter_labeled_reviews
from phonolink.model import ATTRIBUTES, ROW_NO
from phonolink.operators.encoding import sign_rows_with_valid_id
from phonolink.operators.skew import prepare_hash_join_table
from phonolink.operators.tolerant import (
    find_agreeing_pairs,
    leave_one_out_keys,
    odd_attribute,
)
from phonolink.runtime import create_local_table, materialize, run_concurrently

_TICKET = f"sha2(concat_ws(':', {', '.join(PAIR_KEY)}), 256)"

# The pilot sample keeps about one in this many records from each side.
_PILOT_STEP = 8


def _first_tickets(pairs: DataFrame, stratum: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` pairs with the smallest hashes in each stratum, with their rank in ``place``.

    The hash covers the two row numbers, so both data owners sample the same pairs. Spark applies the
    limit of a ranking window before the shuffle, so no single task receives an entire stratum.
    """
    rank = F.row_number().over(Window.partitionBy(*stratum).orderBy(F.expr(_TICKET)))
    return pairs.withColumn("place", rank).filter(F.col("place") <= n)


def _compute_sampling_thresholds(
    pairs: DataFrame, reviewed: DataFrame, stratum: Sequence[str], n: int
) -> DataFrame:
    """Compute, per stratum, an upper ``bound`` on the ``n`` smallest hashes of the pairs not in ``reviewed``.

    The ``n``-th smallest hash of any subset is a valid bound. Strata with fewer than ``n`` pilot pairs get no bound.
    """
    pilot = pairs.filter(
        " AND ".join(f"pmod(xxhash64({name}), {_PILOT_STEP}) = 0" for name in PAIR_KEY)
    )
    sampled = _first_tickets(pilot.join(reviewed, PAIR_KEY, "left_anti"), stratum, n)
    return materialize(
        sampled.filter(F.col("place") == n).selectExpr(*stratum, f"{_TICKET} AS bound")
    )


def _flag_sample_candidates(
    pairs: DataFrame, thresholds: DataFrame, stratum: Sequence[str]
) -> DataFrame:
    """Add a ``contends`` flag, false for pairs whose hash exceeds their stratum's threshold (nearly all of them)."""
    joined = pairs.join(F.broadcast(thresholds), list(stratum), "left")
    return joined.withColumn(
        "contends", F.expr(f"bound IS NULL OR {_TICKET} <= bound")
    ).drop("bound")


def sample_links(
    left: DataFrame,
    right: DataFrame,
    reviews: DataFrame,
    per_stratum: int,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Sample the unlabeled tolerant links, stratified by the mismatched attribute.

    ``sample_weight`` is the number of links each sampled link represents. Links are counted and filtered as they
    are generated, so only sample candidates are materialized and sorted.
    """
    usable_dfs = [records.filter(is_usable(attributes)) for records in (left, right)]
    links = find_agreeing_pairs(*usable_dfs, leave_one_out_keys(attributes), attributes)
    stratified = links.select(
        *PAIR_KEY, F.coalesce(odd_attribute(attributes), F.lit("none")).alias("stratum")
    )
    reviewed = prepare_hash_join_table(
        materialize(filter_labeled_reviews(reviews).select(PAIR_KEY).distinct()),
        PAIR_KEY,
    )
    thresholds = _compute_sampling_thresholds(
        stratified, reviewed, ["stratum"], per_stratum
    )
    unlabeled_links = _flag_sample_candidates(
        stratified.join(reviewed, PAIR_KEY, "left_anti"), thresholds, ["stratum"]
    )
    candidate_key = [
        F.when(F.col("contends"), F.col(name)).alias(name) for name in PAIR_KEY
    ]
    link_counts = materialize(
        unlabeled_links.groupBy("stratum", "contends", *candidate_key).count()
    )
    weights = link_counts.groupBy("stratum").agg(
        (F.sum("count") / F.least(F.sum("count"), F.lit(per_stratum))).alias(
            "sample_weight"
        )
    )
    candidates = link_counts.filter("contends").selectExpr(
        "*", f"explode(sequence(1, least(count, {per_stratum})))"
    )
    sampled = _first_tickets(candidates, ["stratum"], per_stratum)
    return sampled.join(weights, "stratum").select(
        *PAIR_KEY, "stratum", "sample_weight"
    )


def distinct_candidates(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[Sequence[str]],
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return compared pairs that agree on any of ``keys``, keeping only the first record per signature on each side.

    The model cannot distinguish such records, so a large duplicate group yields one pair to review instead of millions.
    """
    signed_dfs = [
        sign_rows_with_valid_id(records, attributes) for records in (left, right)
    ]
    deduplicated_dfs = [
        df.groupBy("signature").agg(F.min(ROW_NO).alias(ROW_NO)) for df in signed_dfs
    ]
    return find_agreeing_pairs(
        *run_concurrently(left.sparkSession, materialize, deduplicated_dfs),
        keys,
        attributes,
    )


def select_d_optimal_patterns(
    model: MatchModel, patterns: np.ndarray, available: np.ndarray, n_picks: int
) -> list[tuple[int, float]]:
    """Return ``(pattern index, information gain)`` for each label to request, most informative first.

    Uses greedy D-optimal design: each pick maximizes the reduction in uncertainty of the model's weights. The
    reduction does not depend on the label, so later picks can account for earlier ones and favor other patterns.
    """
    features = model.features(patterns)
    variances = model.chances(patterns) * (1 - model.chances(patterns))
    covariance = np.linalg.inv(model.precision)
    available = available.copy()
    picks = []
    for _ in range(min(n_picks, int(available.sum()))):
        leverage = variances * (features @ covariance * features).sum(axis=1)
        best = int(np.argmax(np.where(available > 0, leverage, -1)))
        direction = covariance @ features[best]
        covariance -= (
            variances[best] * np.outer(direction, direction) / (1 + leverage[best])
        )
        available[best] -= 1
        picks.append((best, float(np.log2(1 + leverage[best]) / 2)))
    return picks


def select_pairs_for_review(
    candidates: DataFrame,
    reviews: DataFrame,
    model: MatchModel,
    n_batches: int,
    batch_size: int,
) -> DataFrame:
    """Select the most informative unreviewed candidates and assign them to review batches.

    ``gain_bits`` is a label's expected information gain about the model's weights, given the earlier picks.

    The number of coincidental candidates grows with the product of the table sizes. Those whose hash is too high to
    be selected are filtered out in the task that generates them, so they are neither shuffled nor sorted.
    """
    n_picks = n_batches * batch_size
    pairs = candidates.select(*PAIR_KEY, *PATTERN_COLUMNS)
    reviewed = reviews.select(PAIR_KEY).distinct()
    flagged = _flag_sample_candidates(
        pairs,
        _compute_sampling_thresholds(pairs, reviewed, PATTERN_COLUMNS, n_picks),
        PATTERN_COLUMNS,
    )
    unreviewed = materialize(flagged.filter("contends").drop("contends")).join(
        reviewed, PAIR_KEY, "left_anti"
    )
    pool = materialize(_first_tickets(unreviewed, PATTERN_COLUMNS, n_picks))
    counts = np.array(
        sorted(pool.groupBy(PATTERN_COLUMNS).count().collect()), np.int64
    ).reshape(-1, 3)
    patterns = counts[:, :2]
    picks = select_d_optimal_patterns(model, patterns, counts[:, 2], n_picks)

    match_probs = model.chances(patterns)
    pick_counts = np.zeros(len(patterns), dtype=int)
    rows = []
    for pick_idx, (pattern_idx, gain) in enumerate(picks):
        pick_counts[pattern_idx] += 1
        batch_no = pick_idx // batch_size + 1
        rows.append(
            (
                *patterns[pattern_idx],
                pick_counts[pattern_idx],
                batch_no,
                pick_idx + 1,
                match_probs[pattern_idx],
                gain,
            )
        )
    review_plan = create_local_table(
        pool.sparkSession,
        rows,
        "agreement int, gaps int, place int, batch_no int, pick_no int, match_score double, gain_bits double",
    )
    return pool.join(review_plan, [*PATTERN_COLUMNS, "place"]).select(
        "batch_no",
        "pick_no",
        *PAIR_KEY,
        F.bit_count("agreement").alias("n_agree"),
        "match_score",
        "gain_bits",
    )

"""Evaluate linkage rules and decide links using clerical review verdicts."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import has_real_id
from phonolink.functions.phonetic import to_bitmask
from phonolink.model import ATTRIBUTES, ID, ROW_NO
from phonolink.operators.encoding import with_signature
from phonolink.operators.linking import prefix_columns
from phonolink.operators.skew import prepare_hash_join_table, skew_safe_lookup
from phonolink.operators.tolerant import (
    find_agreeing_pairs,
    leave_one_out_keys,
    with_comparison,
)
from phonolink.runtime import create_local_table, materialize

PAIR_KEY = ["a_row_no", "b_row_no"]


def compare_reviewed_pairs(
    reviews: DataFrame,
    left: DataFrame,
    right: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Inner-join reviews to both records, adding the ``agreement`` and ``gaps`` masks and the ``keep`` columns."""
    for side, records in (("a", left), ("b", right)):
        signatures = with_signature(records, attributes).select(
            ROW_NO, "signature", *keep
        )
        reviews = skew_safe_lookup(
            reviews, prefix_columns(signatures, side), [f"{side}_row_no"]
        )
    return with_comparison(reviews, len(attributes))


def filter_labeled_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews with a non-null ``is_match`` verdict."""
    return reviews.filter(F.col("is_match").isNotNull())


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the ``review_id`` and ``is_match`` of the latest verdict for each labeled pair."""
    latest_aggs = F.max("review_id").alias("review_id"), F.max_by(
        "is_match", "review_id"
    ).alias("is_match")
    return filter_labeled_reviews(reviews).groupBy(PAIR_KEY).agg(*latest_aggs)


def get_confirmed_matches(reviews: DataFrame) -> DataFrame:
    """Return the distinct pairs whose latest verdict is a match."""
    return get_latest_verdicts(reviews).filter("is_match")


def decide_links(
    left: DataFrame,
    right: DataFrame,
    reviews: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Assign a ``decision`` to each pair that differs in at most one attribute or was confirmed by a reviewer.

    A labeled pair is ``confirmed`` or ``rejected`` by its latest verdict. An unlabeled pair is ``accepted`` if all
    attributes agree, and ``pending`` otherwise. Only records with real IDs are considered.
    """
    n_attributes = len(attributes)
    valid_dfs = [records.filter(has_real_id()) for records in (left, right)]
    verdicts = materialize(get_latest_verdicts(reviews))
    links = find_agreeing_pairs(
        *valid_dfs, leave_one_out_keys(attributes), attributes, keep=[ID]
    )
    rule_links = links.join(
        prepare_hash_join_table(verdicts, PAIR_KEY), PAIR_KEY, "left"
    )
    confirmed_links = compare_reviewed_pairs(
        verdicts.filter("is_match"), *valid_dfs, attributes, keep=[ID]
    )
    return rule_links.unionByName(
        confirmed_links.filter(F.bit_count("agreement") < n_attributes - 1)
    ).selectExpr(
        *PAIR_KEY,
        f"a_{ID} AS left_id",
        f"b_{ID} AS right_id",
        "bit_count(agreement) AS n_agree",
        "review_id",
        f"""CASE WHEN is_match THEN 'confirmed' WHEN NOT is_match THEN 'rejected'
            WHEN bit_count(agreement) = {n_attributes} THEN 'accepted' ELSE 'pending' END AS decision""",
    )


def _count_verdicts(compared_pairs: DataFrame) -> DataFrame:
    return (
        filter_labeled_reviews(compared_pairs)
        .groupBy("agreement", "gaps", "is_match")
        .count()
    )


def _count_where(condition: str) -> Column:
    return F.expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")


def evaluate_threshold_rules(compared_pairs: DataFrame, n_attributes: int) -> DataFrame:
    """Compute precision, recall and F1 of the rule "at least ``min_agree`` attributes agree" for each threshold."""

    def build_confusion_matrix(min_agree: int) -> Column:
        is_linked = f"bit_count(agreement) >= {min_agree}"
        return F.struct(
            F.lit(min_agree).alias("min_agree"),
            _count_where(f"{is_linked} AND is_match").alias("true_pos"),
            _count_where(f"{is_linked} AND NOT is_match").alias("false_pos"),
            _count_where(f"NOT {is_linked} AND is_match").alias("false_neg"),
            _count_where(f"NOT {is_linked} AND NOT is_match").alias("true_neg"),
        )

    rules = _count_verdicts(compared_pairs).agg(
        F.array(*map(build_confusion_matrix, range(1, n_attributes + 1))).alias("rules")
    )
    return rules.select(F.inline("rules")).selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS link_precision",
        "try_divide(true_pos, true_pos + false_neg) AS link_recall",
        "try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg) AS f1",
    )


def compute_agreement_weights(
    compared_pairs: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute the Fellegi-Sunter (1969) agreement and disagreement weights for each attribute.

    ``m_prob`` and ``u_prob`` are the agreement rates among matches and non-matches, with add-one smoothing.
    """

    def compute_rates(position: int, name: str) -> Column:
        is_present = f"bit_get(gaps, {position}) = 0"
        agrees = f"bit_get(agreement, {position}) = 1"
        n_matches = _count_where(f"{is_present} AND is_match")
        n_non_matches = _count_where(f"{is_present} AND NOT is_match")
        return F.struct(
            F.lit(name).alias("attribute"),
            n_matches.alias("n_matches"),
            n_non_matches.alias("n_others"),
            ((_count_where(f"{agrees} AND is_match") + 1) / (n_matches + 2)).alias(
                "m_prob"
            ),
            (
                (_count_where(f"{agrees} AND NOT is_match") + 1) / (n_non_matches + 2)
            ).alias("u_prob"),
        )

    attribute_rates = F.array(
        *[compute_rates(position, name) for position, name in enumerate(attributes)]
    )
    return (
        _count_verdicts(compared_pairs)
        .agg(attribute_rates.alias("rates"))
        .select(F.inline("rates"))
        .withColumn("agree_weight", F.expr("log2(m_prob / u_prob)"))
        .withColumn("disagree_weight", F.expr("log2((1 - m_prob) / (1 - u_prob))"))
    )


def choose_link_keys(
    matches: DataFrame, key_size: int, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Choose link keys of ``key_size`` attributes by greedy set cover of the compared true ``matches``."""
    uncovered = dict(matches.groupBy("agreement").count().collect())
    n_matches = sum(uncovered.values())
    key_masks = {
        ",".join(key): to_bitmask(map(attributes.index, key))
        for key in combinations(attributes, key_size)
    }

    def get_covered_patterns(link_on: str) -> list[int]:
        return [
            agreement
            for agreement in uncovered
            if agreement & key_masks[link_on] == key_masks[link_on]
        ]

    steps = []
    while True:
        best_key = max(
            sorted(key_masks),
            key=lambda link_on: sum(map(uncovered.get, get_covered_patterns(link_on))),
        )
        n_new = sum(map(uncovered.pop, get_covered_patterns(best_key)))
        if n_new == 0:
            schema = "step_no int, link_on string, n_new long, covered_share double"
            return create_local_table(matches.sparkSession, steps, schema)
        steps.append(
            (
                len(steps) + 1,
                best_key,
                n_new,
                (n_matches - sum(uncovered.values())) / n_matches,
            )
        )

"""Queries that learn linkage rules, weights and models from clerical review labels or unlabelled data."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.learning import (
    decoy_detector,
    learned_linkage,
    release_advice,
    review_queue,
    unlabelled,
    verdicts,
)
from phonolink.learning.match_model import MatchModel, Tally, cross_validate
from phonolink.learning.rarity import score_links_by_idf
from phonolink.model import ATTRIBUTES, ID
from phonolink.plans.reviews import finalize_linkage
from phonolink.queries import sql_parts as sql
from phonolink.queries.inputs import PROJECT, read_left_and_right
from phonolink.queries.sql_parts import expand_template
from phonolink.runtime import materialize, scratch_folder
from phonolink.sources.tables import read_table, write_table
from phonolink.sources.workspace import write_links

WIDTH = len(ATTRIBUTES)


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_reviews")


def _read_compared_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.compare_reviewed_pairs(
        _read_reviews(spark, data_dir), *read_left_and_right(spark, data_dir)
    )


def link_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against the review labels for each minimum number of agreeing attributes."""
    return verdicts.evaluate_threshold_rules(
        _read_compared_reviews(spark, data_dir), WIDTH
    )


_CONFUSIONS = expand_template(
    """SELECT @ AS min_agree,
        count(*) FILTER (n_agree >= @ AND is_match) AS true_pos,
        count(*) FILTER (n_agree >= @ AND NOT is_match) AS false_pos,
        count(*) FILTER (n_agree < @ AND is_match) AS false_neg,
        count(*) FILTER (n_agree < @ AND NOT is_match) AS true_neg
    FROM reviews""",
    " UNION ALL ",
    "123456",
)

LINK_QUALITY_REPORT_SQL = f"""
    WITH {sql.PERSONS_CTE}, {sql.REVIEWS_CTE}
    SELECT *, true_pos / nullif(true_pos + false_pos, 0) AS link_precision,
        true_pos / nullif(true_pos + false_neg, 0) AS link_recall,
        2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
    FROM ({_CONFUSIONS})"""


def learn_agreement_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Fellegi-Sunter agreement weights for each attribute from the review labels."""
    return verdicts.compute_agreement_weights(_read_compared_reviews(spark, data_dir))


_RATES = expand_template(
    """SELECT '@' AS attribute, count(@) FILTER (is_match) AS n_matches, count(@) FILTER (NOT is_match) AS n_others,
        (count(*) FILTER (@ AND is_match) + 1) / (n_matches + 2) AS m_prob,
        (count(*) FILTER (@ AND NOT is_match) + 1) / (n_others + 2) AS u_prob
    FROM reviews""",
    " UNION ALL ",
)

LEARN_AGREEMENT_WEIGHTS_SQL = f"""
    WITH {sql.PERSONS_CTE}, {sql.REVIEWS_CTE}
    SELECT *, log2(m_prob / u_prob) AS agree_weight, log2((1 - m_prob) / (1 - u_prob)) AS disagree_weight
    FROM ({_RATES})"""


def choose_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of three-attribute join keys that together cover the confirmed matches."""
    matches_df = verdicts.compare_reviewed_pairs(
        verdicts.get_confirmed_matches(_read_reviews(spark, data_dir)),
        *read_left_and_right(spark, data_dir),
    )
    return verdicts.choose_link_keys(matches_df, key_size=3)


def estimate_weights_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate agreement rates for matches and non-matches without labels, blocking on first name."""
    return unlabelled.estimate_weights(
        *read_left_and_right(spark, data_dir), blocked_on="first_name", iterations=20
    )


def weigh_links_by_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fuzzy matches by the inverse frequency of their shared codes so matches on common names rank low."""
    return score_links_by_idf(*read_left_and_right(spark, data_dir))


WEIGH_LINKS_BY_RARITY_SQL = f"""
    WITH {sql.PERSONS_CTE},
    known AS MATERIALIZED (
        SELECT *, {expand_template("log2(nullif(count(@) OVER (), 0) / count(*) OVER (PARTITION BY @)) AS @_bits")}
        FROM coded WHERE {sql.is_valid_id()}),
    known_a AS (FROM known WHERE owner_code = 'a'),
    known_b AS (FROM known WHERE owner_code = 'b')
    SELECT a_row_no, b_row_no, n_agree, {expand_template("IF(odd_attribute = '@', 0, @_bits)", " + ")} AS evidence_bits
    FROM {sql.near_pairs("known_a", "known_b")} JOIN known_a ON row_no = a_row_no"""


def score_reviewed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reviewed pair's match probability to help resolve undecided pairs and find suspect labels."""
    scored_df, metrics_df = cross_validate(
        materialize(_read_compared_reviews(spark, data_dir)), WIDTH
    )
    write_table(metrics_df, scratch_folder(spark, "model-quality"))
    return scored_df.select("review_id", *verdicts.PAIR_KEY, "is_match", "match_score")


def link_by_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidate pairs scored by a saved model; the accepted ones are written as a linkage result."""
    workspace = scratch_folder(spark, "linker")
    model = learned_linkage.train_link_model(_read_compared_reviews(spark, data_dir))
    model_df = write_table(model.as_table(spark), f"{workspace}/model")
    candidates_df = learned_linkage.candidate_pairs(
        *read_left_and_right(spark, data_dir)
    )
    scored_df = materialize(learned_linkage.score_candidates(candidates_df, model_df))
    write_links(
        scored_df.filter("is_link").selectExpr(
            f"a_{ID} AS left_id", f"b_{ID} AS right_id"
        ),
        workspace,
        PROJECT,
    )
    return scored_df.select(*verdicts.PAIR_KEY, "n_agree", "match_score", "is_link")


def sample_links_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50 unreviewed links per mismatch stratum, deterministically so either owner can reproduce it."""
    return review_queue.sample_links(
        *read_left_and_right(spark, data_dir),
        _read_reviews(spark, data_dir),
        per_stratum=50,
    )


SAMPLE_LINKS_FOR_REVIEW_SQL = f"""
    WITH {sql.PERSONS_CTE}
    SELECT a_row_no, b_row_no, coalesce(odd_attribute, 'none') AS stratum,
        greatest(count(*) OVER (PARTITION BY odd_attribute) / 50, 1) AS sample_weight
    FROM {sql.near_pairs("a", "b")}
    ANTI JOIN (SELECT * FROM pair_reviews WHERE is_match IS NOT NULL) USING (a_row_no, b_row_no)
    QUALIFY row_number() OVER (PARTITION BY odd_attribute ORDER BY sha256(a_row_no || ':' || b_row_no)) <= 50"""


def apply_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize a linkage: apply review labels first, then accept exact matches and leave the rest pending."""
    return finalize_linkage(
        *read_left_and_right(spark, data_dir),
        _read_reviews(spark, data_dir),
        scratch_folder(spark, "linker"),
        PROJECT,
    )


APPLY_REVIEW_VERDICTS_SQL = f"""
    WITH {sql.PERSONS_CTE},
    known_a AS (FROM coded WHERE owner_code = 'a' AND {sql.is_valid_id()}),
    known_b AS (FROM coded WHERE owner_code = 'b' AND {sql.is_valid_id()}),
    verdicts AS (
        FROM pair_reviews WHERE is_match IS NOT NULL
        QUALIFY review_id = max(review_id) OVER (PARTITION BY a_row_no, b_row_no)),
    pairs AS (
        SELECT a_row_no, b_row_no FROM {sql.near_pairs("known_a", "known_b")}
        UNION SELECT a_row_no, b_row_no FROM verdicts WHERE is_match)
    SELECT a_row_no, b_row_no, x.ncid AS left_id, y.ncid AS right_id, {sql.n_agree("x", "y")} AS n_agree, review_id,
        CASE WHEN is_match THEN 'confirmed' WHEN NOT is_match THEN 'rejected'
            WHEN n_agree = 6 THEN 'accepted' ELSE 'pending' END AS decision
    FROM pairs LEFT JOIN verdicts USING (a_row_no, b_row_no)
    JOIN known_a x ON x.row_no = a_row_no JOIN known_b y ON y.row_no = b_row_no"""


def pick_pairs_to_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five batches of 40 unreviewed pairs whose labels would most improve the model (active learning)."""
    model = MatchModel.fit(Tally.of(_read_compared_reviews(spark, data_dir), WIDTH))
    candidates_df = review_queue.distinct_candidates(
        *read_left_and_right(spark, data_dir), learned_linkage.CANDIDATE_KEYS
    )
    return review_queue.select_pairs_for_review(
        candidates_df, _read_reviews(spark, data_dir), model, n_batches=5, batch_size=40
    )


def learn_decoy_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well name digests distinguish owner c's decoys from real rows if the IDs were hidden."""
    return decoy_detector.score_decoys(read_table(spark, data_dir, "encoded_c"))


def recommend_release_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all combinations of attributes and noise level for owner a by linkage quality versus disclosure risk."""
    return release_advice.recommend_settings(
        *read_left_and_right(spark, data_dir), _read_reviews(spark, data_dir)
    )

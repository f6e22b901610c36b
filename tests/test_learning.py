import math
from collections import Counter, defaultdict
from itertools import combinations, compress

import numpy as np
import pytest
from pyspark.sql import functions as F

from phonolink.learning import (
    decoy_detector,
    match_model,
    release_advice,
    review_queue,
    verdicts,
)
from phonolink.model import ATTRIBUTES, DECOY_ID, NAME_ATTRIBUTES
from phonolink.queries import learning as queries
from phonolink.queries.inputs import read_left_and_right
from phonolink.runtime import create_local_table
from phonolink.sources.tables import read_table
from tests import plain

PATTERNS = np.array(
    [
        (agreement, gaps)
        for agreement in range(64)
        for gaps in range(64)
        if not agreement & gaps
    ]
)


def load_review_comparisons(data_dir):
    """Return reviews whose records both exist, sorted by review ID, with per-attribute ``agreement`` flags."""
    left, right = (
        {row["row_no"]: plain.encode_attributes(row) for row in rows}
        for rows in plain.read_person_tables(data_dir)
    )
    return [
        review
        | {
            "agreement": plain.compare_codes(
                left[review["a_row_no"]], right[review["b_row_no"]]
            )
        }
        for review in sorted(
            plain.read_rows(data_dir, "pair_reviews"),
            key=lambda review: review["review_id"],
        )
        if review["a_row_no"] in left and review["b_row_no"] in right
    ]


def filter_labeled_reviews(reviews):
    return [review for review in reviews if review["is_match"] is not None]


def pair_of(row):
    return row["a_row_no"], row["b_row_no"]


def compute_candidate_pairs(data_dir):
    left, right = (
        [
            (row["row_no"], plain.encode_attributes(row))
            for row in rows
            if plain.has_real_id(row)
        ]
        for rows in plain.read_person_tables(data_dir)
    )
    comparisons = (
        ((a, b), plain.compare_codes(x, y)) for a, x in left for b, y in right
    )
    return {
        pair: sum(agreement)
        for pair, agreement in comparisons
        if sum(agreement) >= 4 and sum(agreement[:4]) >= 3
    }


def test_link_key_selection_matches_brute_force(spark, data_dir):
    latest_reviews = {
        pair_of(review): review
        for review in filter_labeled_reviews(load_review_comparisons(data_dir))
    }
    matches = [
        set(compress(ATTRIBUTES, review["agreement"]))
        for review in latest_reviews.values()
        if review["is_match"]
    ]
    uncovered, expected = matches, []
    while True:
        keys = combinations(ATTRIBUTES, 3)
        neg_coverage, link_on = min(
            (-sum(set(key) <= match for match in uncovered), ",".join(key))
            for key in keys
        )
        if not neg_coverage:
            break
        uncovered = [
            match for match in uncovered if not set(link_on.split(",")) <= match
        ]
        expected.append(
            (
                len(expected) + 1,
                link_on,
                -neg_coverage,
                pytest.approx(1 - len(uncovered) / len(matches)),
            )
        )
    assert (
        list(map(tuple, queries.choose_link_keys(spark, data_dir).collect()))
        == expected
    )


def test_unsupervised_weights_match_em_fit_over_enumerated_pairs(spark, data_dir):
    left, right = (
        plain.read_usable_codes(data_dir, table).values()
        for table in ("persons_a", "persons_b")
    )
    pattern_counts = Counter(
        plain.compare_codes(x[:1] + x[2:], y[:1] + y[2:])
        for x in left
        for y in right
        if x[1] == y[1]
    )

    def likelihood(pattern, rates):
        return math.prod(
            rate if agrees else 1 - rate for agrees, rate in zip(pattern, rates)
        )

    def estimate_agreement_rates(weights):
        total = sum(weights.values())
        rates = [
            sum(w for pattern, w in weights.items() if pattern[i]) / total
            for i in range(5)
        ]
        return [min(max(rate, 0.000001), 0.999999) for rate in rates]

    match_prior, m, u = 0.01, [0.9] * 5, [0.1] * 5
    for _ in range(20):
        non_match_odds = {
            p: (1 - match_prior) * likelihood(p, u) / (match_prior * likelihood(p, m))
            for p in pattern_counts
        }
        matches = {p: n / (1 + non_match_odds[p]) for p, n in pattern_counts.items()}
        match_prior = sum(matches.values()) / pattern_counts.total()
        m, u = estimate_agreement_rates(matches), estimate_agreement_rates(
            {p: n - matches[p] for p, n in pattern_counts.items()}
        )

    actual = queries.estimate_weights_unlabelled(spark, data_dir).collect()
    assert [row.attribute for row in actual] == [
        name for name in ATTRIBUTES if name != "first_name"
    ]
    for row, *rates in zip(actual, m, u):
        assert row[1:] == pytest.approx(
            (*rates, match_prior, pattern_counts.total()), rel=1e-7
        )


def test_every_review_is_scored_and_score_depends_only_on_pair(spark, odd_dir):
    scored_rows = queries.score_reviewed_pairs(spark, odd_dir).collect()
    assert sorted(row.review_id for row in scored_rows) == [
        review["review_id"] for review in load_review_comparisons(odd_dir)
    ]
    assert all(0 <= row.match_score <= 1 for row in scored_rows)
    assert len({(pair_of(row), row.match_score) for row in scored_rows}) == len(
        set(map(pair_of, scored_rows))
    )


def test_cross_validated_auc_is_at_least_agreement_count_baseline(spark, medium_dir):
    reviews = filter_labeled_reviews(load_review_comparisons(medium_dir))
    comparisons_df = verdicts.compare_reviewed_pairs(
        read_table(spark, medium_dir, "pair_reviews"),
        *read_left_and_right(spark, medium_dir),
    )
    scored_df, metrics_df = match_model.cross_validate(comparisons_df, len(ATTRIBUTES))
    model_auc = plain.area_under_roc(
        [(row.match_score, row.is_match) for row in scored_df.collect()]
    )
    baseline_auc = plain.area_under_roc(
        [(sum(review["agreement"]), review["is_match"]) for review in reviews]
    )
    assert model_auc >= baseline_auc
    assert tuple(metrics_df.drop("n_contradicted").first()) == pytest.approx(
        (len(reviews), model_auc, baseline_auc)
    )


def test_match_score_has_no_label_leakage(spark, odd_dir):
    comparisons_df = verdicts.compare_reviewed_pairs(
        read_table(spark, odd_dir, "pair_reviews"), *read_left_and_right(spark, odd_dir)
    )
    a, b = pair_of(filter_labeled_reviews(load_review_comparisons(odd_dir))[0])
    flipped_df = comparisons_df.withColumn(
        "is_match", F.expr(f"is_match <> (a_row_no = {a} AND b_row_no = {b})")
    )
    before, after = (
        {
            pair_of(row): row.match_score
            for row in match_model.cross_validate(df, len(ATTRIBUTES))[0].collect()
        }
        for df in (comparisons_df, flipped_df)
    )
    assert before[a, b] == after[a, b] and before != after


def test_learned_linkage_scores_exactly_the_candidate_pairs(spark, odd_dir):
    scored_rows = queries.link_by_learned_model(spark, odd_dir).collect()
    assert Counter((pair_of(row), row.n_agree) for row in scored_rows) == Counter(
        compute_candidate_pairs(odd_dir).items()
    )
    assert all(
        0 <= row.match_score <= 1 and row.is_link == (row.match_score >= 0.5)
        for row in scored_rows
    )


def test_learned_linkage_f1_is_at_least_rule_based_f1(spark, medium_dir):
    scored_by_pair = {
        pair_of(row): row
        for row in queries.link_by_learned_model(spark, medium_dir).collect()
    }
    reviews = filter_labeled_reviews(load_review_comparisons(medium_dir))
    labeled_rows = [
        (scored_by_pair[pair_of(review)], review["is_match"])
        for review in reviews
        if pair_of(review) in scored_by_pair
    ]

    def f1(rule):
        return (
            2
            * sum(rule(row) and label for row, label in labeled_rows)
            / sum(rule(row) + label for row, label in labeled_rows)
        )

    assert len(labeled_rows) >= 500
    assert f1(lambda row: row.is_link) >= max(
        f1(lambda row: row.n_agree >= 5), f1(lambda row: row.n_agree == 6)
    )


@pytest.mark.parametrize("n_matches, n_others", [(0, 0), (10**9, 0), (10**9, 10**9)])
def test_fit_handles_no_labels_and_perfect_separation(n_matches, n_others):
    is_full_agreement = PATTERNS[:, 0] == 63
    label_counts = match_model.Tally(
        6,
        PATTERNS,
        is_full_agreement * float(n_matches),
        ~is_full_agreement * float(n_others),
    )
    probabilities = match_model.MatchModel.fit(label_counts).chances(PATTERNS)
    assert np.isfinite(probabilities).all()
    assert probabilities[is_full_agreement] == pytest.approx(
        1 if n_matches else 0.5, abs=1e-3
    )


def test_model_with_many_attributes_scores_unseen_patterns_via_expression(spark):
    # Synthetic comparisons and labels: a pair matches if it agrees on at least 10 of 16 attributes.
    masks = np.random.default_rng(3).integers(0, 1 << 16, (2400, 3))
    patterns = np.column_stack(
        [
            masks[:, 0] | masks[:, 1] & masks[:, 2],
            ~masks[:, 0] & ~masks[:, 1] & masks[:, 2],
        ]
    )
    rows = [
        (agreement, gaps, agreement.bit_count() >= 10)
        for agreement, gaps in patterns.tolist()
    ]
    train_df, test_df = (
        create_local_table(spark, split, "agreement int, gaps int, is_match boolean")
        for split in (rows[400:], rows[:400])
    )
    model = match_model.MatchModel.fit(match_model.Tally.of(train_df, 16))
    scored_rows = match_model.with_match_scores(
        test_df, model.as_table(spark)
    ).collect()
    assert [row.match_score for row in scored_rows] == pytest.approx(
        model.chances(patterns[:400])
    )
    assert all((row.match_score > 0.5) == row.is_match for row in scored_rows)


def test_selected_pairs_are_distinct_unreviewed_candidates(spark, odd_dir):
    picks = queries.pick_pairs_to_review(spark, odd_dir).orderBy("pick_no").collect()
    unreviewed = compute_candidate_pairs(odd_dir).keys() - set(
        map(pair_of, plain.read_rows(odd_dir, "pair_reviews"))
    )
    assert (
        len(set(map(pair_of, picks))) == 200 and set(map(pair_of, picks)) <= unreviewed
    )
    assert [(pick.batch_no, pick.pick_no) for pick in picks] == [
        (n // 40 + 1, n + 1) for n in range(200)
    ]
    assert [pick.gain_bits for pick in picks] == sorted(
        (pick.gain_bits for pick in picks), reverse=True
    )


def test_active_learning_outperforms_random_sampling():
    # Synthetic population with known match probabilities; most pairs are obvious matches.
    rng = np.random.default_rng(8)
    agreement_bits = np.array(
        [[agreement >> i & 1 for i in range(6)] for agreement, _ in PATTERNS]
    )
    true_probabilities = 1 / (1 + np.exp(7 - agreement_bits @ [1, 4, 3, 1, 0.5, 2]))
    available = np.select(
        [agreement_bits.sum(axis=1) == 6, agreement_bits.sum(axis=1) >= 4], [20_000, 30]
    )

    def fit(review_counts):
        matches = rng.binomial(review_counts, true_probabilities)
        return match_model.MatchModel.fit(
            match_model.Tally(6, PATTERNS, matches, review_counts - matches)
        )

    def mean_absolute_error(review_counts):
        return np.mean(
            [
                np.abs(fit(review_counts).chances(PATTERNS) - true_probabilities)[
                    available > 0
                ].mean()
                for _ in range(10)
            ]
        )

    picks = review_queue.select_d_optimal_patterns(
        fit(0 * available), PATTERNS, available, 200
    )
    pick_counts = np.bincount(
        [pattern for pattern, _ in picks], minlength=len(PATTERNS)
    )
    assert mean_absolute_error(pick_counts) < 0.7 * mean_absolute_error(
        rng.multinomial(200, available / available.sum())
    )


def test_decoy_detector_auc_is_at_least_rarity_baseline(spark, medium_dir):
    rows = plain.read_rows(medium_dir, "encoded_c")
    counts = {name: Counter(row[name] for row in rows) for name in NAME_ATTRIBUTES}
    rows_with_id = [row for row in rows if row["ncid"]]
    rarity_scores = [
        (
            -math.prod(counts[name][row[name]] for name in counts),
            row["ncid"] == DECOY_ID,
        )
        for row in rows_with_id
    ]
    model_scores = [
        (row.decoy_score, row.is_decoy)
        for row in queries.learn_decoy_detector(spark, medium_dir).collect()
    ]
    assert plain.area_under_roc(model_scores) >= plain.area_under_roc(rarity_scores)


def test_decoy_score_has_no_label_leakage(spark, odd_dir):
    published_df = read_table(spark, odd_dir, "encoded_c")
    rows_with_id = [row for row in plain.read_rows(odd_dir, "encoded_c") if row["ncid"]]
    target_row_no = next(
        row["row_no"] for row in rows_with_id if row["ncid"] != DECOY_ID
    )
    relabeled_df = published_df.withColumn(
        "ncid", F.expr(f"IF(row_no = {target_row_no}, '{DECOY_ID}', ncid)")
    )
    before, after = (
        dict(decoy_detector.score_decoys(df).drop("is_decoy").collect())
        for df in (published_df, relabeled_df)
    )
    assert before.keys() == {row["row_no"] for row in rows_with_id} and all(
        0 <= score <= 1 for score in before.values()
    )
    assert before[target_row_no] == after[target_row_no] and before != after


def test_release_setting_metrics_match_brute_force(spark, data_dir):
    left, right = (
        plain.read_usable_codes(data_dir, table).values()
        for table in ("persons_a", "persons_b")
    )
    settings = (
        queries.recommend_release_settings(spark, data_dir)
        .orderBy("setting_rank")
        .collect()
    )
    assert [setting.setting_rank for setting in settings] == list(
        range(1, 63 * len(release_advice.NOISE_LEVELS) + 1)
    )
    assert [setting.utility for setting in settings] == sorted(
        (setting.utility for setting in settings), reverse=True
    )
    settings_by_key = defaultdict(list)
    for setting in settings:
        settings_by_key[
            tuple(map(ATTRIBUTES.index, setting.link_on.split(",")))
        ].append(setting)
    for key_indices, key_settings in settings_by_key.items():
        left_counts, right_counts = (
            Counter(tuple(row[i] for i in key_indices) for row in rows)
            for rows in (left, right)
        )
        for setting in key_settings:
            assert setting.n_pairs == sum(
                n * right_counts[key] for key, n in left_counts.items()
            )
            assert setting.disclosure_risk == pytest.approx(
                len(left_counts) / (len(left) * (1 + setting.noise / 100))
            )
            assert 0 <= setting.link_precision <= 1 and 0 <= setting.link_recall <= 1


def test_higher_risk_weight_trades_f1_for_lower_disclosure_risk(spark, medium_dir):
    tables = [
        *read_left_and_right(spark, medium_dir),
        read_table(spark, medium_dir, "pair_reviews"),
    ]
    risk_neutral, risk_averse = (
        release_advice.recommend_settings(*tables, risk_weight=weight).first()
        for weight in (0.0, 2.0)
    )
    assert risk_neutral.f1 > 0.8 and risk_neutral.noise == 0
    assert (
        risk_averse.disclosure_risk < risk_neutral.disclosure_risk
        and risk_averse.f1 <= risk_neutral.f1
    )

"""Tests that multi-key jobs shuffle each record a few times at most, rather than once per key."""

from collections import Counter

from phonolink.learning import learned_linkage
from phonolink.learning.rarity import score_links_by_idf
from phonolink.learning.release_advice import recommend_settings
from phonolink.learning.review_queue import distinct_candidates, sample_links
from phonolink.learning.unlabelled import estimate_weights
from phonolink.learning.verdicts import decide_links
from phonolink.model import ATTRIBUTES
from phonolink.operators import lanes
from phonolink.operators.encoding import encode_records
from phonolink.operators.link_sizes import link_size_forecast
from phonolink.operators.privacy import decoy_link_cost
from phonolink.operators.skew import ROWS_PER_TASK, apply_to_small_groups
from phonolink.operators.tolerant import link_all_but_one
from phonolink.plans.maintenance import EncodedTable
from tests import plain
from tests.volumes import generate_persons_df, measure_shuffle

N = 5000


def test_candidate_pairs_on_nine_keys_shuffle_under_three_rows_per_record(spark):
    result = measure_shuffle(
        spark,
        lambda: learned_linkage.candidate_pairs(
            generate_persons_df(spark, N), generate_persons_df(spark, N)
        ),
    )
    assert len(result.rows) == N and result.shuffled < 3 * 2 * N


def test_candidate_pairs_match_cross_join_when_lane_row_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(lanes, "MAX_LANE_ROWS", 0)
    left_df = generate_persons_df(spark, 600, [5] * 6)
    right_df = generate_persons_df(spark, 500, [5] * 6, seed=1)
    join_condition = " OR ".join(
        " AND ".join(f"a.{name} = b.{name}" for name in key)
        for key in learned_linkage.CANDIDATE_KEYS
    )
    expected_df = (
        left_df.alias("a")
        .crossJoin(right_df.alias("b"))
        .filter(join_condition)
        .select("a.row_no", "b.row_no")
    )
    assert plain.collect_multiset(
        learned_linkage.candidate_pairs(left_df, right_df).select(
            "a_row_no", "b_row_no"
        )
    ) == plain.collect_multiset(expected_df)


def test_recommend_settings_does_not_shuffle_per_key(spark):
    reviews_df = plain.create_table_df(spark, "pair_reviews", [(1, 0, 0, True)])
    result = measure_shuffle(
        spark,
        lambda: recommend_settings(
            generate_persons_df(spark, N), generate_persons_df(spark, N), reviews_df
        ),
    )
    assert len(result.rows) == 63 * 5 and result.shuffled < 35 * N


def test_distinct_candidates_does_not_shuffle_per_key(spark):
    input_dfs = generate_persons_df(spark, N), generate_persons_df(spark, N)
    result = measure_shuffle(
        spark, lambda: distinct_candidates(*input_dfs, learned_linkage.CANDIDATE_KEYS)
    )
    assert len(result.rows) == N and result.shuffled < 4 * 2 * N


def test_small_group_batch_size_is_bounded_on_large_tables(spark):
    df = spark.range(2_000_000).selectExpr("id div 10 AS key")
    batch_sizes_df, oversized_df = apply_to_small_groups(
        df,
        "key",
        lambda batch: batch.head(1).assign(size=len(batch))[["size"]],
        "size long",
        ROWS_PER_TASK,
    )
    total_rows, max_batch_size = batch_sizes_df.selectExpr(
        "sum(size)", "max(size)"
    ).first()
    assert oversized_df is None and total_rows == 2_000_000 and max_batch_size < 30_000


def test_link_size_forecast_does_not_shuffle_per_key(spark):
    result = measure_shuffle(
        spark,
        lambda: link_size_forecast(
            generate_persons_df(spark, N), generate_persons_df(spark, N)
        ),
    )
    assert (
        Counter(row.n_a_linked for row in result.rows) == {N: 63}
        and result.shuffled < 35 * N
    )


def test_link_size_forecast_is_unchanged_when_lane_row_limit_is_exceeded(
    spark, monkeypatch
):
    input_dfs = generate_persons_df(spark, 900, [5] * 6), generate_persons_df(
        spark, 700, [5] * 6, seed=1
    )
    expected = plain.collect_multiset(link_size_forecast(*input_dfs))
    monkeypatch.setattr(lanes, "MAX_LANE_ROWS", 0)
    assert plain.collect_multiset(link_size_forecast(*input_dfs)) == expected


def test_idf_scoring_does_not_shuffle_per_key(spark):
    persons_df = generate_persons_df(spark, N, [60] * 6)
    result = measure_shuffle(
        spark,
        lambda: score_links_by_idf(persons_df, persons_df).filter(
            "a_row_no = b_row_no"
        ),
    )
    assert len(result.rows) == N and result.shuffled < 4 * 2 * N


def test_decide_links_does_not_shuffle_per_key(spark):
    reviews_df = plain.create_table_df(spark, "pair_reviews", [(1, 0, 0, False)])
    result = measure_shuffle(
        spark,
        lambda: decide_links(
            generate_persons_df(spark, N), generate_persons_df(spark, N), reviews_df
        ),
    )
    assert (
        Counter(row.decision for row in result.rows)
        == {"accepted": N - 1, "rejected": 1}
        and result.shuffled < 3 * 2 * N
    )


def test_tolerant_linking_shuffles_under_three_rows_per_record(spark):
    result = measure_shuffle(
        spark,
        lambda: link_all_but_one(
            generate_persons_df(spark, N), generate_persons_df(spark, N + 1)
        ),
    )
    assert (
        Counter(row.n_agree for row in result.rows) == {6: N}
        and result.shuffled < 3 * 2 * N
    )


def test_sample_links_does_not_shuffle_per_key(spark):
    reviews_df = plain.create_table_df(spark, "pair_reviews", [(1, 0, 1, False)])
    result = measure_shuffle(
        spark,
        lambda: sample_links(
            generate_persons_df(spark, N),
            generate_persons_df(spark, N + 1),
            reviews_df,
            per_stratum=50,
        ),
    )
    assert (
        Counter(row.sample_weight for row in result.rows) == {N / 50: 50}
        and result.shuffled < 5 * 2 * N
    )


def test_estimate_weights_does_not_shuffle_per_key(spark):
    result = measure_shuffle(
        spark,
        lambda: estimate_weights(
            generate_persons_df(spark, N),
            generate_persons_df(spark, N),
            "first_name",
            iterations=2,
        ),
    )
    assert len(result.rows) == 5 and result.shuffled < 20 * N


def test_unchanged_encoded_rows_are_read_without_a_shuffle(
    spark, configure, odd_dir, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = EncodedTable(spark, str(tmp_path), "a")
    table.create(generate_persons_df(spark, 4 * N))
    table.merge(spark.read.parquet(f"{odd_dir}/person_changes.parquet"))
    result = measure_shuffle(spark, table.read)
    assert len(result.rows) > 3 * N and result.shuffled < N


def test_decoy_link_cost_does_not_shuffle_per_key(spark):
    persons_df = generate_persons_df(spark, N, (20, 5000, 5000, 5000, 3, 3))
    result = measure_shuffle(
        spark,
        lambda: decoy_link_cost(
            persons_df, encode_records(persons_df, "ncid", ATTRIBUTES)
        ),
    )
    assert (
        Counter(row.n_linked for row in result.rows) == {N: 6}
        and result.shuffled < 5 * N
    )


def test_idf_weights_are_looked_up_without_a_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    persons_df = generate_persons_df(spark, N, [60] * 6)
    result = measure_shuffle(spark, lambda: score_links_by_idf(persons_df, persons_df))
    assert (
        sum(row.a_row_no == row.b_row_no for row in result.rows) == N
        and result.shuffled < 3 * 2 * N
    )


def test_decide_links_uses_hash_join_for_reviews(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs_df = decide_links(
        generate_persons_df(spark, N),
        generate_persons_df(spark, N),
        plain.create_table_df(spark, "pair_reviews", [(1, 0, 0, False)]),
    )
    outer_joins = [
        line
        for line in plain.get_query_plan(pairs_df).splitlines()
        if "LeftOuter" in line
    ]
    assert outer_joins and all("HashJoin" in line for line in outer_joins)
    assert Counter(row.decision for row in pairs_df.collect()) == {
        "accepted": N - 1,
        "rejected": 1,
    }

"""Check that sampling pairs for clerical review avoids a full shuffle or sort of the candidates."""

import hashlib
from collections import Counter

import pytest

from phonolink.learning import review_queue
from phonolink.learning.match_model import MatchModel, Tally
from phonolink.learning.verdicts import compare_reviewed_pairs
from phonolink.operators import skew
from tests import plain
from tests.volumes import generate_persons_df, measure_shuffle


def sort_by_pair_hash(pairs):
    return sorted(
        pairs, key=lambda pair: hashlib.sha256(f"{pair[0]}:{pair[1]}".encode()).digest()
    )


def test_selects_unreviewed_pairs_in_hash_order_without_full_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n = 250_000
    candidates_df = spark.range(n).selectExpr(
        "id div 500 AS a_row_no", "id % 500 AS b_row_no", "15 agreement", "0 gaps"
    )
    pairs = sort_by_pair_hash(divmod(i, 500) for i in range(n))
    reviews_df = plain.create_table_df(
        spark,
        "pair_reviews",
        [
            (review_id, *pair, review_id % 2 == 0)
            for review_id, pair in enumerate(pairs[:2000])
        ],
    )
    model = MatchModel.fit(
        Tally.of(
            compare_reviewed_pairs(
                reviews_df,
                generate_persons_df(spark, 500),
                generate_persons_df(spark, 500),
            ),
            6,
        )
    )
    result = measure_shuffle(
        spark,
        lambda: review_queue.select_pairs_for_review(
            candidates_df, reviews_df, model, n_batches=2, batch_size=5
        ),
    )
    assert [(pick.a_row_no, pick.b_row_no) for pick in sorted(result.rows)] == pairs[
        2000:2010
    ]
    assert result.shuffled < n / 10


@pytest.mark.parametrize("hashed_rows", [50, 5000])
def test_sampling_counts_all_links_without_full_sort(spark, monkeypatch, hashed_rows):
    n = 5000
    sorted_row_counts = []
    original_first_tickets = review_queue._first_tickets

    def spy_first_tickets(pairs_df, *args):
        sorted_row_counts.append(pairs_df.count())
        return original_first_tickets(pairs_df, *args)

    monkeypatch.setattr(review_queue, "_first_tickets", spy_first_tickets)
    monkeypatch.setattr(skew, "MAX_HASHED_ROWS", hashed_rows)
    persons_df = generate_persons_df(spark, n)
    links = sort_by_pair_hash((row_no, row_no) for row_no in range(n))
    reviews_df = plain.create_table_df(
        spark,
        "pair_reviews",
        [(review_id, *link, True) for review_id, link in enumerate(links[:501])],
    )
    with_duplicate_df = persons_df.union(persons_df.filter(f"row_no = {links[501][0]}"))
    sample_df = review_queue.sample_links(
        persons_df, with_duplicate_df, reviews_df, per_stratum=5
    )
    assert plain.collect_multiset(sample_df) == Counter(
        (*link, "none", 900.0) for link in [links[501], *links[501:505]]
    )
    assert max(sorted_row_counts) < n / 4

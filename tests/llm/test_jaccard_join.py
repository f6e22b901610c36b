import random

import pytest

from phonolink.llm import jaccard_join
from phonolink.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm import brute_force
from tests.llm.helpers import (
    sort_rows,
    create_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
)


def assert_matches_brute_force(spark, rows, width, percent):
    actual_df = jaccard_components(create_documents_df(spark, rows), width, percent)
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force.find_components(rows, width, percent)
    )


def test_thresholds_chains_short_texts_and_edge_cases_match_brute_force(spark):
    words = generate_text(1, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 5)]
    boundary_texts = [" ".join(words[300 : 300 + size]) for size in (12, 11, 9)]
    texts = [*chain, *boundary_texts, "TWO\t words", "two words x", "X", "É", "é"]
    assert_matches_brute_force(
        spark, [*enumerate(reversed(texts)), (None, chain[0]), *edge_case_rows()], 3, 90
    )


@pytest.mark.parametrize("width, percent", [(1, 50), (3, 90), (5, 80), (2, 100)])
def test_random_near_duplicates_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [generate_text(seed, 30 * seed) for seed in range(1, 6)]
    for _ in range(300):
        words = rng.choice(texts).split()
        edit_positions = set(
            rng.choices(
                range(len(words)),
                k=rng.randint(0, 1 + len(words) * (100 - percent) // 90 // width),
            )
        )
        texts.append(
            replace_words(
                " ".join(words[: len(words) - rng.randint(0, 2)]),
                edit_positions,
                rng.choice("xyz"),
            )
        )
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), width, percent)


def test_large_near_duplicate_cluster_needs_few_verifications_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_verified(pairs_df, *args),
    )
    base_text = generate_text(1, 150)
    rows = [
        (doc_id, replace_words(base_text, {doc_id % 150}, f"v{doc_id}-"))
        for doc_id in range(1500)
    ]
    components_df = jaccard_components(
        create_documents_df(
            spark, rows + [(doc_id, base_text) for doc_id in range(2000, 3000)]
        ),
        3,
        90,
    )
    assert sort_rows(
        components_df.select("component_id", "component_size").distinct().collect()
    ) == [(0, 2500)]
    assert sum(pair_counts) < 3 * len(rows)


def test_shared_boilerplate_produces_no_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_join_pairs = jaccard_join.join_pairs

    def join_pairs_spy(*args):
        pairs_df = original_join_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "join_pairs", join_pairs_spy)
    rows = [
        (doc_id, f"{generate_text('boilerplate', 95)} {generate_text(doc_id, 7)}")
        for doc_id in range(500)
    ]
    assert (
        jaccard_components(create_documents_df(spark, rows), 3, 90)
        .filter("component_size > 1")
        .isEmpty()
    )
    assert pair_counts and sum(pair_counts) == 0


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(spark):
    base_text = generate_text(1, 200)
    docs_df = create_documents_df(
        spark,
        [
            (3, base_text),
            (2, replace_words(base_text, {50})),
            (4, base_text),
            (None, base_text),
            *edge_case_rows(),
        ],
    )
    expected_df = create_documents_df(
        spark, [(2, replace_words(base_text, {50})), *dict.fromkeys(edge_case_rows())]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.collect()) == sort_rows(expected_df.collect())


def test_empty_input_returns_no_rows_and_validates_min_percent(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_percent"):
        jaccard_components(create_documents_df(spark, []), min_percent=0.9)

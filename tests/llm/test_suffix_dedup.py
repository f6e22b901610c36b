import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from phonolink.llm.deep_shallow import deep_shallow_sort
from phonolink.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.helpers import (
    sort_rows,
    create_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"]), max_size=7).map(
            b"".join
        )
    ),
    st.integers(0, 40),
)
def test_deep_shallow_sort_returns_sorted_order_and_lcp_lengths(strings, shallow_depth):
    results = list(deep_shallow_sort(strings, shallow_depth))
    sorted_strings = sorted(strings)
    assert sorted(index for index, _ in results) == list(range(len(strings)))
    assert [strings[index] for index, _ in results] == sorted_strings
    assert [lcp for _, lcp in results] == [
        len(commonprefix(pair)) for pair in zip([b"", *sorted_strings], sorted_strings)
    ]


def assert_matches_brute_force(spark, rows, window, **options):
    actual = remove_duplicate_substrings(
        create_documents_df(spark, rows), window, **options
    ).collect()
    actual = [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(kept))
        for doc_id, n_bytes, spans, kept in actual
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force.remove_repeated_spans(rows, window)
    )


def test_length_threshold_is_exact_and_matches_respect_document_boundaries(spark):
    rng = random.Random(1)
    long_text, short_text, split_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 600)
    )
    texts = [
        f"1{long_text}2",
        f"3{long_text}4",
        f"1{short_text}2",
        f"3{short_text}4",
        split_text[:300],
        split_text[300:],
        split_text,
    ]
    deduplicated_df = remove_duplicate_substrings(
        create_documents_df(spark, list(enumerate(texts)))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert [
        bytes(row.kept).decode() for row in deduplicated_df.orderBy("doc_id").collect()
    ] == ["12", "34", *texts[2:]]


def test_duplicates_near_duplicates_periodic_text_and_edge_cases_match_brute_force(
    spark,
):
    base_text = generate_text(1, 500)
    passage = generate_text(2, 70)
    texts = [
        base_text,
        base_text,
        replace_words(base_text, {100, 130, 300}),
        f"{passage} | {passage}",
        "a" * 400,
        "b" * 401,
        "é" * 5000,
    ]
    texts += [
        f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 40)}"
        for seed in range(3, 30)
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows()], 400)


@pytest.mark.parametrize("window", [8, 50])
def test_random_texts_with_small_alphabet_match_brute_force(spark, window):
    rng = random.Random(window)
    blocks = [
        "".join(rng.choices("abcé", k=rng.randint(1, window // 3)))
        for _ in range(9 if window < 20 else 4)
    ]
    assert_matches_brute_force(
        spark,
        [
            (doc_id, "".join(rng.choices(blocks, k=rng.randint(0, 90))))
            for doc_id in range(60)
        ],
        window,
    )


def test_oversized_buckets_are_split_without_losing_matches(spark):
    rng = random.Random(5)
    shared_passage = generate_text(1, 52)
    contexts = [generate_text(seed, 12) for seed in range(10, 40)]
    texts = [
        f"{rng.choice(contexts)}{i % 7} {shared_passage} {i % 11}{rng.choice(contexts)}"
        for i in range(120)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[:5])), 400, pieces_per_task=40
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def assert_matches_brute_force_with_words(spark, rows, window, min_words, **options):
    actual = [
        (
            doc_id,
            n_bytes,
            list(map(tuple, spans)),
            bytes(kept),
            list(map(tuple, passages)),
            bytes(cleaned),
        )
        for doc_id, n_bytes, spans, kept, passages, cleaned in remove_duplicate_substrings(
            create_documents_df(spark, rows), window, min_words=min_words, **options
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force.remove_duplicate_passages(rows, window, min_words)
    )


def test_word_matches_ignore_case_and_whitespace_and_respect_document_boundaries(spark):
    base_text = generate_text(1, 500)
    passage = generate_text(2, 51)
    other_passage = generate_text(3, 51)
    split_words = generate_text(4, 80).split()
    texts = [
        base_text,
        replace_words(base_text, {100, 151, 203}),
        passage.replace("a", "A"),
        passage.replace(" ", " \r\n\t"),
    ]
    texts += [
        f"{other_passage} {other_passage}",
        " ".join(split_words[:40]),
        " ".join(split_words[40:]),
        "\n".join(split_words),
        "a " * 51,
        "b " * 52,
    ]
    assert_matches_brute_force_with_words(
        spark, [*enumerate(texts), *edge_case_rows()], 400, 51
    )


@pytest.mark.parametrize("width, n_different", [(2, 90), (12, 2)])
def test_random_texts_with_small_vocabulary_match_brute_force(
    spark, width, n_different
):
    rng = random.Random(width)
    vocabulary = generate_text(width, n_different).split()
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randint(0, 90))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force_with_words(spark, rows, 100, width)


def test_frequent_passage_below_min_words_is_removed_only_if_adjacent_word_repeats(
    spark,
):
    shared_passage = generate_text(1, 50)
    texts = [f"before{i % 290} {shared_passage} after{i}" for i in range(300)]
    assert_matches_brute_force_with_words(
        spark, list(enumerate(texts)), 800, 51, pieces_per_task=100
    )

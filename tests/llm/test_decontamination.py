import math
import re
from collections import Counter

import numpy as np
import pytest

from phonolink.llm.decontamination import LeakRule, drop_leaks, find_leaks
from phonolink.llm.hamming_index import HammingIndex
from phonolink.runtime import create_local_table
from tests.llm.helpers import (
    sort_rows,
    create_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item {item_id}", 12 + 7 * item_id))
    for item_id in range(10)
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_table(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS key"
    )


def leaks(spark, texts, items=BENCHMARK_ITEMS, **options):
    result_df = find_leaks(
        create_documents_df(spark, list(enumerate(texts))),
        create_benchmark_df(spark, items),
        **options,
    )
    return [row.leaks for row in result_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize("radius, blocks", [(0, 4), (7, 4), (15, 8), (20, 16)])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 1 << 64, 300, np.uint64)
    queries = fingerprints ^ np.packbits(
        rng.random((300, 64)) < rng.random((300, 1)) * 0.4
    ).view(np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = [
        (i, j, distances[i, j]) for i, j in np.argwhere(distances <= radius) if j % 2
    ]
    assert (
        sorted(
            HammingIndex(
                fingerprints, np.arange(300) % 2, radius, blocks
            ).within_radius(queries, 1)
        )
        == expected
    )


def test_detects_verbatim_reformatted_and_edited_items_but_not_fragments(spark):
    item_text = BENCHMARK_ITEMS[8][1]
    verbatim, reformatted, edited, two_items, fragment, clean = leaks(
        spark,
        [
            f"{generate_text(1, 65_520)} {item_text} {generate_text(2, 10)}",
            item_text.title().replace("Ss", "ß").replace(" ", ",\n"),
            f"{generate_text(3, 5)} {replace_words(item_text, {30})}",
            f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[0][1]}",
            f"{generate_text(4, 80)} {item_text[: len(item_text) // 2]} {generate_text(5, 80)}",
            generate_text(6, 500),
        ],
    )
    assert list(map(tuple, verbatim + reformatted)) == [
        (8, 1.0, 0, 65_520, 68),
        (8, 1.0, 0, 0, 68),
    ]
    assert [(leak.item_id, leak.similarity) for leak in edited] == [(8, 59 / 64)]
    assert [(leak.item_id, leak.first_word) for leak in two_items] == [(0, 19), (1, 0)]
    assert fragment == clean == []


def test_text_shorter_than_item_is_compared_in_full(spark):
    words = BENCHMARK_ITEMS[8][1].split()
    missing_end, missing_start, missing_middle, first_third = leaks(
        spark,
        [
            " ".join(subset)
            for subset in (words[:-1], words[3:], words[:30] + words[31:], words[:23])
        ],
    )
    assert [
        (leak.item_id, leak.similarity, leak.first_word, leak.n_words)
        for leak in missing_end + missing_start + missing_middle
    ] == [
        (8, 126 / 127, 0, 67),
        (8, 122 / 125, 0, 65),
        (8, 118 / 127, 0, 67),
    ]
    assert first_third == []


def test_matches_brute_force_sliding_window_comparison(spark):
    prompt = generate_text("prompt", 14)
    items = [(item_id, f"{prompt} {text}") for item_id, text in BENCHMARK_ITEMS]
    texts = [
        f"{generate_text(n, 9)} {replace_words(items[n % 10][1], {n % 23, n % 37 + 9})} {generate_text(-n, 9)}"
        for n in range(1, 60)
    ]

    def get_shingles(text):
        words = re.findall(r"\w+", text)
        return list(zip(*(words[offset:] for offset in range(5))))

    doc_frequency = Counter(
        shingle for _, text in items for shingle in set(get_shingles(text))
    )

    def sum_idf_weights(counts):
        return sum(
            n
            * math.ceil(
                64 * (math.log1p(10 / doc_frequency.get(shingle, 1)) / math.log1p(10))
            )
            for shingle, n in counts.items()
        )

    expected = set()
    for doc_id, doc_shingles in enumerate(map(get_shingles, texts)):
        for item_id, item_counts in (
            (item_id, Counter(get_shingles(text))) for item_id, text in items
        ):
            windows = [
                Counter(doc_shingles[i : i + item_counts.total()])
                for i in range(len(doc_shingles) - item_counts.total() + 1)
            ]
            max_similarity = max(
                (
                    2
                    * sum_idf_weights(window & item_counts)
                    / (sum_idf_weights(window) + sum_idf_weights(item_counts))
                    for window in windows
                ),
                default=0,
            )
            expected |= (
                {(doc_id, item_id, max_similarity)} if max_similarity >= 0.8 else set()
            )

    def collect_matches(**options):
        return {
            (n, *leak[:2])
            for n, doc_leaks in enumerate(leaks(spark, texts, items, **options))
            for leak in doc_leaks
        }

    assert (
        collect_matches(rule=LeakRule(radius=64, blocks=16), shingles_per_pass=350)
        == expected
    )
    assert len(collect_matches() & expected) >= 0.9 * len(expected) > 15


def test_handles_short_duplicate_and_empty_items(spark):
    items = [
        (1, "two WORDS"),
        (1, "two WORDS"),
        (2, None),
        (3, "?!"),
        (None, BENCHMARK_ITEMS[0][1]),
    ]
    leaks_per_doc = leaks(
        spark, ["just two words", "words two", BENCHMARK_ITEMS[0][1], ""], items
    )
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks_per_doc] == [
        [1],
        [],
        [None],
        [],
    ]


def test_drop_leaks_removes_only_contaminated_rows(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1021, BENCHMARK_ITEMS[2][1]),
            (None, BENCHMARK_ITEMS[3][1]),
            *edge_case_rows(),
        ],
    )
    assert sort_rows(
        drop_leaks(docs_df, create_benchmark_df(spark)).collect()
    ) == sort_rows(create_documents_df(spark, edge_case_rows()).collect())


def test_handles_empty_inputs(spark):
    assert leaks(spark, []) == []
    assert leaks(spark, ["a b c"], items=[]) == [[]]

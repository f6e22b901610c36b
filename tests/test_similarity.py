"""Check that the text similarity search shuffles little data. All texts are synthetic."""

import random
from string import ascii_uppercase

from phonolink.operators import screening, similarity
from phonolink.runtime import create_local_table
from tests.plain import collect_multiset


def create_texts_df(spark, texts):
    return create_local_table(spark, enumerate(texts), "text_id long, text string")


def test_long_texts_sharing_only_a_vocabulary_are_not_candidate_pairs(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(ascii_uppercase[:11], k=1500)) for _ in range(100)]
    candidates = similarity.find_candidate_text_pairs(
        create_texts_df(spark, [*texts, texts[0] + "XYZ"]), 0.7
    )
    assert collect_multiset(candidates.drop("sizes")) == {(0, 100): 1}


def test_chunking_large_buckets_returns_the_same_pairs(spark, monkeypatch):
    rng = random.Random(2)
    random_parts = ["".join(rng.choices(ascii_uppercase, k=25)) for _ in range(1500)]
    texts = create_texts_df(
        spark,
        [
            f"{ascii_uppercase} {part}{suffix}"
            for part in random_parts
            for suffix in ("12345", "67890")
        ],
    )
    expected = collect_multiset(similarity.find_similar_texts(texts, 0.7))
    monkeypatch.setattr(similarity, "CHUNK_TEXTS", 30)
    assert (
        collect_multiset(similarity.find_similar_texts(texts, 0.7)) == expected
        and len(expected) > 1450
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, unmatched = screening.split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
    )
    assert unmatched.filter("id % 100 = 0").isEmpty()
    assert candidates.count() == 100_000 - unmatched.count() < 2500

import random
import unicodedata
from collections import Counter
from unittest.mock import Mock

import pytest

from phonolink.model import ATTRIBUTES
from phonolink.operators import assignment, key_counts, link_sizes, linking
from phonolink.queries import linking as queries
from phonolink.runtime import create_local_table
from tests import plain
from tests.plain import collect_multiset, create_persons_df


def standardized_codes(row):
    decomposed = [unicodedata.normalize("NFKD", row[name] or "") for name in ATTRIBUTES]
    return tuple(
        plain.code("".join(c for c in text if unicodedata.category(c)[0] in "LN"))
        for text in decomposed
    )


def test_standardized_links_match_brute_force(spark, data_dir):
    left, right = (
        [
            (row["row_no"], standardized_codes(row), plain.encode_attributes(row))
            for row in rows
            if plain.has_real_id(row)
        ]
        for rows in (
            plain.read_rows(data_dir, table) for table in ("persons_a", "persons_b")
        )
    )
    expected = Counter(
        (a, b, raw_x != raw_y)
        for a, x, raw_x in left
        for b, y, raw_y in right
        if x == y and all(x)
    )
    assert collect_multiset(queries.link_standardized(spark, data_dir)) == expected
    assert any(is_new for _, _, is_new in expected)


def test_assignment_matches_greedy_reference(spark, data_dir):
    expected = plain.greedy_assignment(
        *[
            plain.read_usable_codes(data_dir, table)
            for table in ("persons_a", "persons_b")
        ]
    )
    assert collect_multiset(queries.assign_one_to_one(spark, data_dir)) == expected


def assert_matches_greedy_assignment(spark, left, right, rows_per_task):
    codes_by_side = [
        dict(enumerate(tuple(map(plain.code, text.split())) for text in side))
        for side in (left, right)
    ]
    assigned_df = assignment.assign_one_to_one(
        create_persons_df(spark, left),
        create_persons_df(spark, right),
        rows_per_task=rows_per_task,
    )
    assert collect_multiset(assigned_df) == plain.greedy_assignment(*codes_by_side)


def test_components_exceeding_task_limit_match_greedy_assignment(spark):
    rng = random.Random(3)
    left, right = (
        [
            " ".join(rng.choices("PQRS", k=2)) + f" {rng.choice('XXXXXY')} A A A"
            for _ in range(60)
        ]
        for _ in "ab"
    )
    assert_matches_greedy_assignment(spark, left, right, rows_per_task=40)


def test_dense_component_uses_run_based_matching(spark, monkeypatch):
    rng = random.Random(11)
    left, right = (
        [" ".join(rng.choices("PQRSTUVWXYZ123", k=2)) + " A A A A" for _ in range(n)]
        for n in (500, 400)
    )
    match_by_runs_spy = Mock(wraps=assignment._match_by_runs)
    monkeypatch.setattr(assignment, "_match_by_runs", match_by_runs_spy)
    assert_matches_greedy_assignment(spark, left, right, rows_per_task=160)
    match_by_runs_spy.assert_called_once()


def test_heavily_duplicated_near_matches_are_paired_in_order(spark):
    left = ["P A A A A A", "Q A A A A A"] * 300 + ["Z Z Z Z Z Z"] * 500
    right = ["R A A A A A"] * 400 + ["Z Z Z Z Z Y", "Y Z Z Z Z Z"] * 3
    assert_matches_greedy_assignment(spark, left, right, rows_per_task=50)


def test_phonetic_gain_counts_skewed_keys_without_enumerating_spelling_pairs(spark):
    rng = random.Random(5)
    spellings = ["Lee", "LEA", "Lo"]
    left, right = (
        [" ".join(rng.choices(spellings, k=6)) for _ in range(150)] + ["B B B B B B"]
        for _ in "ab"
    )
    pairs = [
        (
            row_no,
            ",".join(
                name for name, p, q in zip(ATTRIBUTES, x.split(), y.split()) if p != q
            )
            or "none",
        )
        for row_no, x in enumerate(left)
        for y in right
        if x[0] == y[0]
    ]
    n_pairs = Counter(pattern for _, pattern in pairs)
    n_rows = Counter(pattern for _, pattern in set(pairs))
    gain_df = link_sizes.phonetic_gain(
        create_persons_df(spark, left), create_persons_df(spark, right)
    )
    assert "at_least" in plain.get_query_plan(gain_df)
    assert collect_multiset(gain_df.drop("pair_share")) == Counter(
        (pattern, n, n_rows[pattern]) for pattern, n in n_pairs.items()
    )


@pytest.mark.parametrize("required", [0, 0b10, 0b1111])
def test_key_counts_are_exact_for_every_attribute_subset(spark, required):
    rng = random.Random(9)
    signatures = {
        tuple(rng.choices(["A000", "A000", "A100", "😀666", "\x00000"], k=4))
        for _ in range(90)
    }
    groups = [
        (codes, rng.choice([0, 1, 3, 10**11]), rng.choice([0, 2, 10**11 + 1]))
        for codes in sorted(signatures)
    ]

    def compute_expected_counts(mask):
        left, right = Counter(), Counter()
        for codes, n_a, n_b in groups:
            key = tuple(key_counts.mask_to_attributes(mask, codes))
            left, right = left + Counter({key: n_a}), right + Counter({key: n_b})
        shared_keys = left.keys() & right.keys()
        n_pairs = sum(left[key] * right[key] for key in shared_keys)
        return (
            mask,
            len(shared_keys),
            n_pairs,
            sum(map(left.get, shared_keys)),
            sum(map(right.get, shared_keys)),
            len(left),
        )

    rows = [("".join(codes), n_a, n_b) for codes, n_a, n_b in groups]
    signature_counts_df = create_local_table(
        spark, rows, "signature string, n_a long, n_b long"
    )
    expected = Counter(
        compute_expected_counts(mask)
        for mask in range(1, 16)
        if mask & required == required
    )
    assert (
        collect_multiset(
            key_counts.compute_key_overlaps(signature_counts_df, 4, required)
        )
        == expected
    )


@pytest.mark.parametrize("passes", [[], [[]], [["nope"]]])
def test_rejects_invalid_passes(spark, passes):
    persons_df = create_persons_df(spark, ["A A A A A A"])
    with pytest.raises(ValueError):
        linking.link_in_passes(persons_df, persons_df, passes)

import random
from collections import Counter
from itertools import combinations
from string import ascii_uppercase

import pytest
from pyspark.sql import functions as F

from phonolink.model import ATTRIBUTES
from phonolink.operators import similarity, sketches
from phonolink.operators.records import union_owners
from phonolink.queries import sketches as queries
from phonolink.runtime import create_local_table
from tests import plain
from tests.plain import collect_multiset


def create_distinct_persons_df(spark, start, end):
    """Return synthetic person records with a unique combination of phonetic codes per ID."""
    attribute_exprs = [
        f"char(65 + id div {11**position} % 11) AS {name}"
        for position, name in enumerate(ATTRIBUTES)
    ]
    return spark.range(start, end).selectExpr(
        "id AS row_no", "string(id) AS ncid", *attribute_exprs
    )


def test_distinct_key_estimates_against_exact_counts(spark, data_dir):
    codes = plain.read_usable_codes(data_dir, "persons_a").values()
    estimates = queries.approx_distinct_keys(spark, data_dir).collect()
    assert len({estimate.link_on for estimate in estimates}) == 63
    for link_on, n_records, n_keys in estimates:
        exact = len(
            {
                tuple(row[ATTRIBUTES.index(name)] for name in link_on.split(","))
                for row in codes
            }
        )
        assert n_records == len(codes) and n_keys == pytest.approx(exact, rel=0.05)


def test_estimates_beyond_sketch_size_ignore_duplicates_and_order(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 3)
    records = create_distinct_persons_df(spark, 0, 60_000)
    estimates = dict(
        sketches.estimate_distinct_keys(records.coalesce(1)).drop("n_records").collect()
    )
    assert estimates[",".join(ATTRIBUTES)] == pytest.approx(60_000, rel=0.05)
    assert estimates == dict(
        sketches.estimate_distinct_keys(records.union(records))
        .drop("n_records")
        .collect()
    )


def test_owner_overlap_against_exact_sets(spark, data_dir):
    tables = ("persons_a", "persons_b", "encoded_c")
    usable_rows = {
        table[-1]: filter(plain.is_usable, plain.read_rows(data_dir, table))
        for table in tables
    }
    keys = {owner: set(map(plain.digests, usable_rows[owner])) for owner in "ab"}
    keys["c"] = {tuple(row[name] for name in ATTRIBUTES) for row in usable_rows["c"]}
    expected = Counter(
        (x, y, len(keys[x] | keys[y]), len(keys[x] & keys[y]))
        for x, y in combinations("abc", 2)
    )
    assert collect_multiset(queries.approx_owner_overlap(spark, data_dir)) == expected


def test_key_sketches_stay_small_and_accurate_for_large_tables(spark):
    tables = {
        "a": create_distinct_persons_df(spark, 0, 400_000),
        "b": create_distinct_persons_df(spark, 300_000, 600_000),
    }
    key_sketches = union_owners(
        {owner: sketches.build_key_sketch(table) for owner, table in tables.items()}
    )
    overlap = sketches.estimate_overlaps(key_sketches, [("a", "b")]).first()
    assert (overlap.n_either, overlap.n_shared) == pytest.approx(
        (600_000, 100_000), abs=18_000
    )
    assert key_sketches.agg(F.max(F.length("sketch"))).first()[0] < 600_000


def test_frequent_digests_against_exact_counts(spark, data_dir):
    rows = queries.approx_frequent_digests(spark, data_dir).collect()
    reported = {(name, value): (n, n_cells) for name, value, n, n_cells in rows}
    for name in ATTRIBUTES:
        counts = Counter(
            row[name] for row in plain.read_rows(data_dir, "encoded_c") if row[name]
        )
        total = counts.total()
        for value, count in counts.items():
            if (name, value) in reported:
                assert count >= 0.005 * total
                assert reported[name, value] == (
                    pytest.approx(count, abs=0.005 * total),
                    total,
                )
            else:
                assert count < 0.01 * total


def test_frequent_values_when_cardinality_exceeds_counters(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 3)
    mostly_unique_expr = "CASE WHEN id % 100 = 0 THEN 'in' WHEN id % 201 = 1 THEN 'out' ELSE string(id) END AS v"
    values = spark.range(200_000).selectExpr(mostly_unique_expr)
    ((_, value, estimate, _),) = sketches.estimate_frequent_values(
        values, queries.DOMINANT_SHARE, ["v"]
    ).collect()
    assert value == "in" and estimate == pytest.approx(2000, abs=200)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    left_keys_by_row = plain.read_usable_codes(data_dir, "persons_a")
    right_keys = set(plain.read_usable_codes(data_dir, "persons_b").values())
    candidate_row_nos = [
        row.row_no
        for row in queries.prefilter_link_candidates(spark, data_dir).collect()
    ]
    candidate_keys = {left_keys_by_row[row_no] for row_no in candidate_row_nos}
    assert sorted(candidate_row_nos) == sorted(
        row_no
        for row_no, key in left_keys_by_row.items()
        if key in right_keys or key in candidate_keys
    )
    assert len(candidate_keys - right_keys) <= max(
        2, 0.01 * len(set(left_keys_by_row.values()) - right_keys)
    )


def trigrams(text):
    return {text[start : start + 3] for start in range(len(text) - 2)}


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def test_similar_records_against_brute_force(spark, data_dir):
    rows = sorted(
        (
            row["row_no"],
            trigrams(plain.upper(" ".join(row[name] for name in ATTRIBUTES))),
            plain.encode_attributes(row),
        )
        for row in plain.read_rows(data_dir, "persons_a")
        if plain.is_usable(row)
    )
    scored_pairs = (
        (a, b, jaccard(a_grams, b_grams), a_codes == b_codes)
        for (a, a_grams, a_codes), (b, b_grams, b_codes) in combinations(rows, 2)
    )
    expected = Counter(pair for pair in scored_pairs if pair[2] >= 0.7)
    actual = collect_multiset(queries.approx_similar_records(spark, data_dir))
    assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert all(pair in actual for pair in expected if pair[2] == 1)


def test_pairs_just_above_the_threshold_are_found(spark):
    rng = random.Random(6)
    prefixes = ["".join(rng.choices(ascii_uppercase, k=44)) for _ in range(1000)]
    texts = [
        prefix + "".join(rng.choices(ascii_uppercase, k=9))
        for prefix in prefixes
        for _ in range(2)
    ]
    expected = {
        (n, n + 1)
        for n in range(0, 2000, 2)
        if jaccard(trigrams(texts[n]), trigrams(texts[n + 1])) >= 0.7
    }
    result = similarity.find_similar_texts(
        create_local_table(spark, enumerate(texts), "text_id long, text string"), 0.7
    )
    pairs = set(collect_multiset(result.drop("similarity")))
    assert (
        len(expected) > 800 and pairs <= expected and len(pairs) >= 0.96 * len(expected)
    )

import math
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import phonolink
from phonolink.model import ATTRIBUTES, DECOY_ID
from phonolink.operators.decoys import make_lifelike_decoys, top_up_decoys
from phonolink.operators.records import select_usable_records
from phonolink.operators.validation import profile_digests
from phonolink.runtime import create_local_table
from phonolink.sources.tables import read_table
from tests import plain
from tests.plain import collect_multiset


@pytest.fixture
def hundred(spark):
    rows = [(n, f"{chr(65 + n % 26)}lbert", 20 + n % 50) for n in range(100)]
    return create_local_table(spark, rows, "id long, name string, age int")


@pytest.mark.parametrize("noise", [0, 29, 100])
def test_adds_exact_decoy_count_and_preserves_real_rows(hundred, noise):
    encoded_df = phonolink.encode_dataset(hundred, "id", noise)
    assert encoded_df.count() == 100 + noise
    expected_df = phonolink.encode_attributes(phonolink.as_strings(hundred), "id")
    assert collect_multiset(
        phonolink.drop_decoys(encoded_df, "id")
    ) == collect_multiset(expected_df)


def test_same_seed_gives_same_rows_and_order_regardless_of_partitioning(hundred):
    first, second = (
        phonolink.encode_dataset(hundred.repartition(n), "id", 50, seed="s").collect()
        for n in (1, 7)
    )
    assert first == second
    assert first != phonolink.encode_dataset(hundred, "id", 50, seed="t").collect()


def test_rows_are_sorted_by_attribute_with_decoys_interleaved(hundred):
    rows = phonolink.encode_dataset(hundred, "id", 50, ["name"], seed="s").collect()
    assert [row.name for row in rows] == sorted(row.name for row in rows)
    decoy_flags = [row.id == DECOY_ID for row in rows]
    assert (
        sum(
            previous != current
            for previous, current in zip(decoy_flags, decoy_flags[1:])
        )
        > 10
    )


def test_decoy_codes_are_hashed_without_reencoding(hundred):
    decoy_rows = phonolink.make_decoys(hundred, "id", 40, "s").collect()
    published_df = phonolink.encode_dataset(hundred, "id", 40, seed="s").filter(
        F.col("id") == DECOY_ID
    )
    assert collect_multiset(published_df) == Counter(
        (DECOY_ID, plain.sha(row.name), plain.sha(row.age)) for row in decoy_rows
    )


def test_decoy_codes_are_uniform_and_independent(spark):
    table = phonolink.decoy_codes(spark, 108_000, ["x", "y"], "s").toArrow()
    counts = Counter(table["x"].to_pylist())
    assert table["decoy_no"].to_pylist() == list(range(108_000))
    assert len(counts) == 5400 and all(
        re.fullmatch("[A-Y][0-5]{3}", code) for code in counts
    )
    chi_squared = sum((count - 20) ** 2 / 20 for count in counts.values())
    assert abs(chi_squared - 5399) < 5 * math.sqrt(2 * 5399)
    assert (
        sum(x == y for x, y in zip(table["x"].to_pylist(), table["y"].to_pylist())) < 50
    )


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (dict(id_col="id", noise=-1), "noise"),
        (dict(id_col="id", noise=101), "noise"),
        (dict(id_col="id", noise=12.5), "noise"),
        (dict(id_col="ID", noise=10), "unknown"),
        (dict(id_col="id", noise=10, columns=["nope"]), "unknown"),
        (dict(id_col="id", noise=10, columns=[]), "at least one"),
        (dict(id_col="id", noise=10, columns=["id"]), "at least one"),
        (dict(id_col="id", noise=10, columns=["tags"]), "nested"),
    ],
)
def test_encode_dataset_rejects_invalid_arguments(hundred, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        phonolink.encode_dataset(
            hundred.withColumn("tags", F.array("name")), **arguments
        )


def test_only_selected_columns_are_published_and_checked_for_missing_values(spark):
    rows = [
        ("0", "1", "Lee", "Ann", None),
        ("1", "2", "", "Bo", "x"),
        ("2", DECOY_ID, "Lee", "Cy", "x"),
    ]
    schema = "_c0 string, `the id` string, `last.name` string, `first``name` string, note string"
    df = create_local_table(spark, rows, schema)
    encoded_df = phonolink.encode_dataset(df, "the id", 0, ["first`name", "last.name"])
    assert encoded_df.columns == ["the id", "last.name", "first`name"]
    assert collect_multiset(encoded_df) == {
        ("1", plain.sha("L000"), plain.sha("A500")): 1
    }
    assert phonolink.select_attributes(df, "the id").columns == df.columns[1:]


def test_obscure_order_never_sorts_by_id(spark):
    df = create_local_table(
        spark, [("1", "z"), ("2", "y"), ("3", None)], "id string, value string"
    )
    for seed in "abcd":
        assert [
            row.id for row in phonolink.obscure_order(df, "id", seed).collect()
        ] == ["3", "2", "1"]
    with pytest.raises(ValueError, match="cannot sort"):
        phonolink.obscure_order(df, "id", by="id")


def test_top_up_adds_distinct_decoys_and_is_idempotent(hundred):
    published_df = phonolink.encode_dataset(hundred, "id", 10, seed="s")
    topped_up_df = top_up_decoys(published_df, "id", 30, "s")
    assert collect_multiset(
        topped_up_df.filter("NOT is_new").drop("is_new")
    ) == collect_multiset(published_df)
    assert (
        topped_up_df.filter(F.col("id") == DECOY_ID).drop("is_new").distinct().count()
        == 30
    )
    for noise in (30, 5):
        assert (
            top_up_decoys(topped_up_df.drop("is_new"), "id", noise)
            .filter("is_new")
            .isEmpty()
        )


def test_lifelike_decoys_follow_real_frequency_distribution(spark, small_dir):
    real_digests = [
        plain.digests(row)
        for row in plain.read_rows(small_dir, "persons_a")
        if plain.is_usable(row)
    ]
    records_df = select_usable_records(
        read_table(spark, small_dir, "persons_a"), "ncid", ATTRIBUTES
    )
    codes_df = make_lifelike_decoys(
        phonolink.phonetic_codes(records_df.repartition(3), ATTRIBUTES),
        "ncid",
        100,
        "s",
    )
    decoys = phonolink.digest_columns(codes_df, ATTRIBUTES).collect()
    assert sorted(row.decoy_no for row in decoys) == list(range(len(real_digests)))
    for index, name in enumerate(ATTRIBUTES):
        expected, actual = Counter(row[index] for row in real_digests), Counter(
            row[name] for row in decoys
        )
        assert actual.keys() <= expected.keys()
        assert all(
            abs(actual[digest] - count) <= 6 * math.sqrt(count) + 6
            for digest, count in expected.items()
        )
    assert sum(tuple(row[2:]) in set(real_digests) for row in decoys) < 3


def test_lifelike_and_topped_up_decoys_use_same_secret_as_real_records(hundred):
    # Dummy secret for testing only.
    options = dict(seed="s", secret="made-up")
    rows = phonolink.encode_dataset(
        hundred, "id", 50, lifelike=True, **options
    ).collect()
    real_digests, decoy_digests = (
        {row.name for row in rows if (row.id == DECOY_ID) == is_decoy}
        for is_decoy in (False, True)
    )
    assert (
        len(rows) == 150
        and decoy_digests <= real_digests
        and plain.sha("A416") not in real_digests
    )

    topped_up_df = top_up_decoys(
        phonolink.encode_dataset(hundred, "id", 10, **options), "id", 30, **options
    )
    assert collect_multiset(topped_up_df.drop("is_new")) == collect_multiset(
        phonolink.encode_dataset(hundred, "id", 30, **options)
    )


def test_detect_id_column_scans_all_rows(spark):
    digest = plain.sha("A000")
    schema = "_c0 string, x string, y string, z string"
    rows = [("0", None, digest, "id")] * 150
    assert phonolink.detect_id_column(create_local_table(spark, rows, schema)) == "z"
    assert (
        phonolink.detect_id_column(
            create_local_table(spark, [*rows, ("1", digest, "late", "id")], schema)
        )
        == "y"
    )
    for rows_without_id in ([], [("0", digest, None, digest)]):
        with pytest.raises(ValueError, match="cannot detect"):
            phonolink.detect_id_column(
                create_local_table(spark, rows_without_id, schema)
            )


def test_profile_digests_raises_when_every_value_is_a_digest(spark):
    df = create_local_table(spark, [(plain.sha("A000"), None)], "x string, y string")
    with pytest.raises(PySparkException, match="cannot detect the ID column"):
        profile_digests(df).collect()

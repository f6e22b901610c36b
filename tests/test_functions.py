import csv
import hmac
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phonolink.functions import csv_text, digests, names, phonetic, text
from phonolink.runtime import create_local_table
from tests import plain

TEXT_BATCHES = st.lists(
    st.text() | st.text("abchwxyzBCHW dt-é1😀"), min_size=50, max_size=100
)
few_large_examples = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def apply(spark, expression, values):
    return [
        result
        for (result,) in create_local_table(spark, [(v,) for v in values], "v string")
        .select(expression)
        .collect()
    ]


def test_phonetic_code_matches_known_values(spark):
    expected_codes = {
        "Robert": "R163",
        "Rupert": "R163",
        "Ashcraft": "A261",
        "Tymczak": "T522",
        "Pfister": "P236",
        "Lee": "L000",
        "van der Berg": "V536",
        "N310": "N000",
        "42": "4000",
        "123 Main St": "1552",
        "Émile": "É540",
        "Muñoz": "M200",
        " ": " 000",
        "": "",
        None: None,
    }
    assert apply(spark, phonetic.phonetic_code("v"), expected_codes) == list(
        expected_codes.values()
    )
    assert list(map(plain.code, expected_codes)) == list(expected_codes.values())


@few_large_examples
@given(values=TEXT_BATCHES)
def test_phonetic_code_matches_reference_for_arbitrary_text(spark, values):
    assert apply(spark, phonetic.phonetic_code("v"), values) == list(
        map(plain.code, values)
    )


def test_missing_values_never_match(spark):
    schema = "p string, q string, r string, s string, t string"
    df = create_local_table(spark, [("Smith", None, "", "----", "Smyth")], schema)
    signatures_df = df.select(
        phonetic.phonetic_signature("pqrs").alias("x"),
        phonetic.phonetic_signature("tqrs").alias("y"),
    )
    result = signatures_df.select(
        "x", phonetic.agreement_mask("x", "y", 4), phonetic.missing_mask("x", 4)
    ).first()
    assert tuple(result) == ("S530---------000", 0b1001, 0b0110)


def test_digest_matches_known_value(spark):
    expected = "9841ba9e86d8bbc72379d20791640a315e5c20ec9f75b5550b12b894af26f47f"
    assert apply(spark, digests.digest(F.col("v")), ["R163", None]) == [expected, None]


# Dummy secrets for testing only.
@pytest.mark.parametrize("secret", ["k", "clé", "x" * 64, "y" * 65])
def test_keyed_digest_is_standard_hmac(spark, secret):
    values = ["R163", "É540", ""]
    expected = [
        hmac.new(secret.encode(), value.encode(), "sha256").hexdigest()
        for value in values
    ]
    assert apply(spark, digests.digest(F.col("v"), secret), values) == expected


def test_digest_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        digests.digest(F.col("v"), "")


def test_is_digest_requires_full_lowercase_match(spark):
    valid_digest = plain.sha("R163")
    values = [
        valid_digest,
        valid_digest.upper(),
        valid_digest[:-1],
        valid_digest + "0",
        valid_digest + "\n",
        " " + valid_digest,
        "",
        None,
    ]
    assert apply(spark, digests.is_digest(F.col("v")), values) == [
        True,
        *[False] * 6,
        None,
    ]


def test_row_fingerprint_preserves_column_boundaries(spark):
    df = create_local_table(
        spark,
        [("ab", "c"), ("a", "bc"), ("a:1:b", "c"), ("a", "b:1:c")],
        "x string, y string",
    )
    assert df.select(digests.row_fingerprint(["x", "y"])).distinct().count() == 4


@few_large_examples
@given(
    records=st.lists(
        st.lists(st.text('a ,"\\é😀\t'), min_size=1, max_size=5),
        min_size=30,
        max_size=60,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_records(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        apply(spark, csv_text.split_fields("v"), buffer.getvalue().splitlines())
        == records
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    assert apply(
        spark, csv_text.split_fields("v"), ['"' + 'a,""' * 50_000 + '",z']
    ) == [['a,"' * 50_000, "z"]]


def test_standardize_text(spark):
    values = [" Muñoz-O'Neil ", "Muñoz", "ﬁ ½", "李 明", "...", None]
    assert apply(spark, text.standardize_text(F.col("v")), values) == [
        "MunozONeil",
        "Munoz",
        "fi12",
        "李明",
        "",
        None,
    ]


def test_project_name_normalization_is_consistent_in_spark_and_python(spark):
    valid_names = [
        "Demo",
        " a ",
        "007",
        "ΟΔΟΣ",
        "İ",
        "a.b",
        "x\ny",
        "x" * 300,
        "~refused",
    ]
    invalid_names = [None, "", ".", "..", "../x", "a/b", "a\\b"]
    normalized_names = apply(
        spark, names.normalize_project_name(F.col("v")), valid_names + invalid_names
    )
    assert normalized_names == [
        *map(names.check_project, valid_names),
        *[None] * len(invalid_names),
    ]
    assert apply(spark, names.safe_folder_name(F.col("v")), valid_names) == list(
        map(names.folder_name, valid_names)
    )
    for name in invalid_names:
        with pytest.raises(ValueError, match="project name"):
            names.check_project(name)


def test_sanitize_file_name(spark):
    expected_names = {
        "../annex/late roll.csv": "annex_late_roll.csv",
        "West (final).CSV": "West_final.CSV",
        "é ﬁ\t/ x.csv": "e_fi_x.csv",
        "a\\b.csv_.": "ab.csv",
        "李.csv": "csv",
    }
    assert apply(spark, names.sanitize_file_name(F.col("v")), expected_names) == list(
        expected_names.values()
    )

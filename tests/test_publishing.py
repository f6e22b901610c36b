import csv

import pytest

import phonolink
from phonolink.model import ATTRIBUTES, DECOY_ID
from phonolink.operators import privacy
from phonolink.operators.decoys import DECOY_DIGITS, DECOY_LETTERS
from phonolink.plans import publish
from phonolink.queries.inputs import create_publisher_workspace
from phonolink.sources.tables import read_table
from tests import plain
from tests.plain import collect_multiset


@pytest.fixture
def published(spark, odd_dir):
    return read_table(spark, odd_dir, "encoded_c")


@pytest.fixture
def records(spark, odd_dir):
    return read_table(spark, odd_dir, "persons_a")


def test_line_positions_match_written_file_order(spark, published, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    phonolink.write_encoded(
        published.withColumnRenamed("row_no", "_c0").repartition(5), str(tmp_path)
    )
    lines = (
        publish.publish_exchange_file(spark, str(tmp_path))
        .orderBy("line_position")
        .collect()
    )
    with open(tmp_path / "exchange.csv", newline="") as file:
        header, *written_rows = csv.reader(file)
    assert header == ["ncid", *ATTRIBUTES]
    assert [line.line_position for line in lines] == list(
        range(1, published.count() + 1)
    )
    assert written_rows == [[cell or "" for cell in line[:-1]] for line in lines]


def test_union_of_complete_and_quarantined_records_equals_input(
    spark, records, tmp_path
):
    quarantine_df = publish.quarantine_incomplete(records, str(tmp_path))
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/complete")
    ) + collect_multiset(quarantine_df.select(records.columns)) == collect_multiset(
        records
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, published, tmp_path
):
    publish.quarantine_damaged(published, str(tmp_path))
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "quarantine")
    )
    assert collect_multiset(accepted_df.select(published.columns)) + collect_multiset(
        quarantine_df.select(published.columns)
    ) == collect_multiset(published)
    assert all(
        len(row[name]) == 64 for row in accepted_df.collect() for name in ATTRIBUTES
    )


def test_new_decoys_are_interleaved_in_written_file(spark, small_dir, tmp_path):
    original_df = phonolink.read_encoded(
        spark, create_publisher_workspace(spark, small_dir)
    )
    augmented_df = publish.raise_noise(original_df, str(tmp_path), "ncid", 50, "s")
    stored_df = phonolink.read_encoded(spark, str(tmp_path))
    assert stored_df.columns == ["ncid", *ATTRIBUTES] and collect_multiset(
        stored_df
    ) == collect_multiset(augmented_df.drop("is_new").replace("", None))
    first_half = [
        line for part in plain.read_part_lines(f"{tmp_path}/encoded") for line in part
    ][: stored_df.count() // 2]
    assert (
        sum(line.startswith(DECOY_ID) for line in first_half)
        > original_df.filter(f"ncid = '{DECOY_ID}'").count()
    )


def test_noise_can_be_raised_in_place(spark, odd_dir):
    workspace = create_publisher_workspace(spark, odd_dir)
    before = collect_multiset(phonolink.read_encoded(spark, workspace).drop("_c0"))
    publish.raise_noise(
        phonolink.read_encoded(spark, workspace), workspace, "ncid", 100
    )
    assert before < collect_multiset(phonolink.read_encoded(spark, workspace))


def test_masking_tokenizes_ids_and_private_map_restores_them(
    spark, published, tmp_path
):
    # The secrets are dummy test values.
    private_map_df = publish.mask_record_ids(
        published, f"{tmp_path}/public", f"{tmp_path}/private", "first"
    )
    public_df = phonolink.read_encoded(spark, f"{tmp_path}/public")
    tokens = [row.token for row in public_df.collect()]
    assert public_df.columns == ["token", *ATTRIBUTES] and tokens == sorted(set(tokens))
    restored_df = public_df.join(private_map_df, "token").select(published.columns)
    assert collect_multiset(restored_df) == collect_multiset(
        published.replace("", None, list(ATTRIBUTES))
    )
    assert not set(tokens) & {
        row.token for row in privacy.with_tokens(published, "second").collect()
    }
    with pytest.raises(ValueError, match="secret"):
        privacy.with_tokens(published, "")


def test_k_anonymity_suppresses_rare_keys_despite_duplicate_ids(spark, tmp_path):
    rows = [("same", "Lee")] * 3 + [(f"id{n}", "Smith") for n in range(3)]
    persons_df = plain.create_table_df(
        spark, "persons_a", [(n, *row, *[None] * 5) for n, row in enumerate(rows)]
    )
    extract_df = publish.publish_common_keys(
        persons_df, ["last_name"], 3, str(tmp_path)
    )
    assert collect_multiset(extract_df.drop("ncid")) == {(plain.sha("S530"), 3): 3}
    assert sorted(
        row.row_no for row in spark.read.parquet(f"{tmp_path}/withheld").collect()
    ) == [0, 1, 2]


def test_digest_lookups_have_expected_row_counts(spark):
    decoy_codes_df = privacy.build_digest_lookup(spark, DECOY_LETTERS, DECOY_DIGITS)
    assert (
        privacy.build_digest_lookup(
            spark, privacy.GUESSABLE_INITIALS, privacy.SOUNDEX_DIGITS
        ).count()
        == 12_348
    )
    assert (
        decoy_codes_df.filter(
            decoy_codes_df.code.rlike(privacy.IMPOSSIBLE_CODE)
        ).count()
        == 1_500
    )


def test_recommended_settings_redact_key_from_query_plans(records, configure):
    # The secret is a dummy test value.
    inner_key_hex = bytes(byte ^ 0x36 for byte in b"made-up").hex().upper()
    assert inner_key_hex not in plain.get_query_plan(
        phonolink.encode_records(records, "ncid", ATTRIBUTES, "made-up"), "extended"
    )
    configure({"spark.sql.redaction.string.regex": "nothing to hide"})
    assert inner_key_hex in plain.get_query_plan(
        phonolink.encode_records(records, "ncid", ATTRIBUTES, "made-up")
    )

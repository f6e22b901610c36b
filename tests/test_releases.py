"""Tests for republishing, publishing options and single-file exchange. All person data and secrets are synthetic."""

import re
import unicodedata
from collections import Counter

import pytest

import phonolink
from phonolink import cli
from phonolink.model import ATTRIBUTES
from phonolink.plans.publish import raise_noise
from phonolink.queries.encoding import encode_standardized
from tests import plain
from tests.plain import collect_multiset


def digest_of(text):
    return plain.sha(plain.code(text))


@pytest.fixture
def people_file(tmp_path):
    (tmp_path / "people.csv").write_text(
        "id,name,city\n007,Muñoz,Rome\n 7,O'Neil,-\nNA, MUNOZ,Oslo\n", encoding="utf-8"
    )
    return f"{tmp_path}/people.csv"


def test_reencoding_keeps_exchange_file_in_sync_with_encoded_folder(
    spark, tmp_path, people_file
):
    owner_dir = tmp_path / "owner"

    def assert_exchange_file_in_sync():
        records = [
            line
            for part in plain.read_part_lines(owner_dir / "encoded")
            for line in part[1:]
        ]
        assert (owner_dir / "exchange.csv").read_text().splitlines() == [
            "id,name",
            *records,
        ]

    phonolink.encode_file(
        spark, people_file, str(owner_dir), "id", 0, exchange_file=True
    )
    old_digests = set(
        re.findall("[0-9a-f]{64}", (owner_dir / "exchange.csv").read_text())
    )
    phonolink.encode_file(
        spark, people_file, str(owner_dir), "id", 0, ["name"], secret="made-up"
    )
    assert old_digests and not any(
        digest in path.read_text()
        for digest in old_digests
        for path in owner_dir.rglob("*.csv")
    )
    assert_exchange_file_in_sync()
    raise_noise(
        phonolink.read_encoded(spark, str(owner_dir)),
        str(owner_dir),
        "id",
        100,
        secret="made-up",
    )
    assert phonolink.read_encoded(spark, str(owner_dir)).count() == 6
    assert_exchange_file_in_sync()


def test_standardization_is_optional_and_preserves_ids(spark, tmp_path, people_file):
    args = ["encode", people_file, str(tmp_path), "--id", "id", "--noise", "0"]
    assert cli.main([*args, "--standardize"], spark) == 0
    assert dict(
        phonolink.read_encoded(spark, str(tmp_path)).drop("city").collect()
    ) == dict.fromkeys(["007", "NA"], plain.sha("M520"))
    assert cli.main(args, spark) == 0
    assert dict(phonolink.read_encoded(spark, str(tmp_path)).drop("city").collect())[
        "007"
    ] == plain.sha("M200")


def test_standardized_release_matches_brute_force(spark, data_dir):
    def standardize(text):
        return "".join(
            c
            for c in unicodedata.normalize("NFKD", text or "")
            if unicodedata.category(c)[0] in "LN"
        )

    rows = [
        row for row in plain.read_rows(data_dir, "persons_b") if plain.has_real_id(row)
    ]
    standardized_rows = [
        (row["ncid"], [standardize(row[name]) for name in ATTRIBUTES]) for row in rows
    ]
    expected = Counter(
        (ncid, *map(digest_of, values))
        for ncid, values in standardized_rows
        if all(values)
    )
    assert collect_multiset(encode_standardized(spark, data_dir)) == expected


def test_mask_command_accepts_encoder_output(spark, tmp_path, people_file):
    (tmp_path / "secret").write_text("made-up")
    phonolink.encode_file(spark, people_file, f"{tmp_path}/own", "id", 100)
    folders = [f"{tmp_path}/{name}" for name in ("own", "public", "map")]
    assert (
        cli.main(
            ["mask", *folders, "--id", "id", "--secret-file", f"{tmp_path}/secret"],
            spark,
        )
        == 0
    )
    public_df = phonolink.read_encoded(spark, folders[1])
    private_map_df = spark.read.parquet(folders[2])
    assert (
        public_df.columns == ["token", "name", "city"]
        and private_map_df.filter("is_decoy").count() == 3
    )
    assert collect_multiset(
        public_df.join(private_map_df, "token").select("id", "name", "city")
    ) == collect_multiset(phonolink.read_encoded(spark, folders[0]))


def test_link_command_accepts_csv_files_with_different_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"id,name\n1,{digest_of('Lee')}\n2,{digest_of('Kim')}\n"
    )
    (tmp_path / "b.csv").write_text(f"name,id\n{digest_of('Lea')},9\n")
    assert (
        cli.main(
            [
                "link",
                f"{tmp_path}/a.csv",
                f"{tmp_path}/b.csv",
                str(tmp_path),
                "P",
                "--id",
                "id",
            ],
            spark,
        )
        == 0
    )
    assert collect_multiset(phonolink.read_links(spark, str(tmp_path), "p")) == {
        ("1", "9"): 1
    }


def test_recover_file_command_writes_matches_to_single_file(spark, tmp_path):
    lee_digest = digest_of("Lee")
    (tmp_path / "published.csv").write_text(
        f"name,key\n{lee_digest},007\n{lee_digest},7\n{lee_digest},007\n,8\n{lee_digest},Fake Index\n"
    )

    def run_recover(result_csv, project="Received"):
        (tmp_path / "result.csv").write_text(result_csv)
        return cli.main(
            [
                "recover-file",
                f"{tmp_path}/published.csv",
                f"{tmp_path}/result.csv",
                str(tmp_path),
                project,
            ],
            spark,
        )

    def read_output_lines():
        (output_file,) = tmp_path.glob("matched/project=received/*.csv")
        return output_file.read_text().splitlines()

    assert run_recover("other,key\n7,007\nx,007\ny,8\nz,Fake Index\nw,\n") == 0
    assert read_output_lines() == ["name,key", f"{lee_digest},007", f"{lee_digest},007"]
    assert phonolink.read_links(spark, str(tmp_path), "received").count() == 5
    assert run_recover("other\n7\n") == run_recover("key\n7\n", project="a/b") == 2
    assert len(read_output_lines()) == 3
    assert run_recover("key\n") == 0 and read_output_lines() == ["name,key"]
    (tmp_path / "published.csv").write_text("name,key\n")
    assert run_recover("key\n7\n") == 0 and read_output_lines() == ["name,key"]

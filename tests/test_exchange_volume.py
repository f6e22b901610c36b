"""Tests that an exchange keeps output size and shuffle volume per record low."""

import gzip
from collections import Counter

from pyspark.sql import functions as F

import phonolink
from phonolink.model import ATTRIBUTES
from phonolink.operators import encoding
from phonolink.operators.linking import link_records
from phonolink.queries import linking
from phonolink.sources.workspace import input_path, write_input
from tests.plain import collect_multiset
from tests.volumes import generate_persons_df, measure_shuffle

N = 20_000


def test_compressed_exchange_writes_same_lines_in_fewer_bytes(spark, tmp_path):
    for variant, compress in (("plain", False), ("gzip", True)):
        owners = []
        for owner_code in "ab":
            workspace = f"{tmp_path}/{variant}/{owner_code}"
            write_input(
                generate_persons_df(spark, 500, [20] * 6).drop("row_no"),
                workspace,
                "people",
                compress,
            )
            owners.append(
                phonolink.Owner(
                    input_path(workspace, "people"), workspace, seed=owner_code
                )
            )
        phonolink.run_exchange(
            spark,
            *owners,
            f"{tmp_path}/{variant}/linker",
            "Demo",
            "ncid",
            10,
            compress=compress,
        )
    for folder in (
        "a/input/people",
        "a/encoded",
        "b/encoded",
        "linker/links/project=demo",
        "b/matched/project=demo",
    ):
        plain_parts = [
            part.read_bytes()
            for part in (tmp_path / "plain" / folder).glob("part-*.csv")
        ]
        gzip_parts = [
            part.read_bytes()
            for part in (tmp_path / "gzip" / folder).glob("part-*.csv.gz")
        ]
        lines = Counter(line for part in plain_parts for line in part.splitlines()[1:])
        assert lines == Counter(
            line
            for part in gzip_parts
            for line in gzip.decompress(part).splitlines()[1:]
        )
        assert lines.total() == (550 if folder.endswith("encoded") else 500)
        assert folder.endswith("people") or sum(map(len, gzip_parts)) < 0.6 * sum(
            map(len, plain_parts)
        )


def test_recovery_shuffles_compact_digests_and_preserves_values(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic malformed and unique values.
    edge_case_col = F.expr(
        "array(NULL, '', '7', sha2(ncid, 256), repeat('x', 200))[int(ncid) % 5]"
    )
    encoded_df = encoding.encode_records(
        generate_persons_df(spark, N, [50] * 6), "ncid", ATTRIBUTES
    )
    encoded_df = encoded_df.withColumns(
        {
            "a.`b`": F.when(F.col("ncid") < 500, edge_case_col),
            "number": F.length("ncid"),
        }
    )
    links_df = spark.range(N).selectExpr("string(id div 3 * 3) AS ncid")
    result = measure_shuffle(
        spark, lambda: phonolink.keep_linked(encoded_df, links_df, "ncid")
    )
    assert Counter(map(tuple, result.rows)) == collect_multiset(
        encoded_df.filter("int(ncid) % 3 = 0")
    )
    assert result.n_bytes < 70 * N


def test_link_in_groups_shuffles_each_id_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    published_df = spark.range(N).selectExpr("id", "string(id div 2) AS name")
    result = measure_shuffle(
        spark,
        lambda: phonolink.link_in_groups(
            published_df, published_df.union(published_df), "id"
        ),
    )
    assert len(result.rows) == 3 * N // 2 and result.shuffled < 1.1 * 3 * N


def test_link_owners_compresses_encoded_tables(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        linking, "scratch_folder", lambda _, label: f"{tmp_path}/{label}"
    )
    expected_df = link_records(*linking.read_left_and_right(spark, odd_dir)).select(
        "left_id", "right_id"
    )
    assert collect_multiset(linking.link_owners(spark, odd_dir)) == collect_multiset(
        expected_df
    )
    assert {part.suffix for part in tmp_path.glob("owner-*/encoded/part-*")} == {".gz"}
    assert {part.suffix for part in tmp_path.glob("linker/links/*/part-*")} == {".csv"}


def test_encode_dataset_bounds_rows_per_sort_partition(spark, monkeypatch):
    persons_df = generate_persons_df(spark, N, [50] * 6).drop("row_no")
    expected = phonolink.encode_dataset(persons_df, "ncid", 10, seed="s").collect()
    monkeypatch.setattr(encoding, "ROWS_PER_TASK", 1000, raising=False)
    published_df = phonolink.encode_dataset(persons_df, "ncid", 10, seed="s")
    assert published_df.collect() == expected
    assert (
        max(collect_multiset(published_df.select(F.spark_partition_id())).values())
        < 1500
    )

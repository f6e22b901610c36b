from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import phonolink
from phonolink import cli
from phonolink.model import DECOY_ID, NAME_ATTRIBUTES
from phonolink.plans import exchange
from phonolink.queries.inputs import read_left_and_right
from phonolink.runtime import create_local_table
from tests import plain
from tests.plain import collect_multiset

# Source files for two data owners. All person records are synthetic.
HEADER = ",NCID,last_name,first_name,midl_name,street_name,res_city_desc,birth_age\n"
FILE_A = """\
0,A001,SMITH,JOHN,LEE,MAIN,RALEIGH,42
1,A002,ASHCRAFT,ROBERT,PAUL,OAK,DURHAM,35
2,A003,O'BRIEN,CATHERINE,ANN,PINE,CARY,29
3,A004,PFISTER,MARY,,ELM,APEX,61
4,007,TYMCZAK,PETER,JAMES,5TH,WILSON,50
5,A006,HONEYMAN,SUSAN,MAE,LAKE,BOONE,39
"""
FILE_B = """\
0,B001,SMYTH,JON,LEA,MAINE,RALEIGH,47
1,B002,SMITH,JOHN,LEE,MAIN,RALEIGH,42
2,B003,ASHCROFT,RUPERT,PAUL,OAK,DURHAM,35
3,B004,OBRIEN,KATHERINE,ANN,PINE,CARY,29
4,B005,PFISTER,MARY,JO,ELM,APEX,61
5,B006,TYMCZAK,PETER,JAMES,5TH,WILSON,50
6,B007,HONEYMAN,SUSAN,MAE,LAKE,BOONE,40
"""
EXPECTED_LINKS = Counter(
    [("A001", "B001"), ("A001", "B002"), ("A002", "B003"), ("007", "B006")]
)


@pytest.fixture
def owners(tmp_path):
    for name, text in (("a", FILE_A), ("b", FILE_B)):
        (tmp_path / f"{name}.csv").write_text(HEADER + text)
    return [
        phonolink.Owner(f"{tmp_path}/{name}.csv", f"{tmp_path}/{name}") for name in "ab"
    ]


@pytest.fixture
def encoded(spark, owners):
    """Encode both files with the same seed so that their first two decoys are identical."""
    source_dfs = [phonolink.read_records(spark, owner.source) for owner in owners]
    return [phonolink.encode_dataset(df, "NCID", 50, seed="s") for df in source_dfs]


def ids(df):
    return sorted(row.NCID for row in df.collect())


def test_spelling_variants_link_in_either_direction(encoded):
    assert collect_multiset(phonolink.link(*encoded, "NCID")) == EXPECTED_LINKS
    assert (
        collect_multiset(
            phonolink.link(*encoded[::-1], "NCID").select("right_id", "left_id")
        )
        == EXPECTED_LINKS
    )


def test_keep_decoys_includes_decoy_links(encoded):
    assert collect_multiset(
        phonolink.link(*encoded, "NCID", keep_decoys=True)
    ) == EXPECTED_LINKS + Counter({(DECOY_ID, DECOY_ID): 2})


def test_link_on_selected_attributes(encoded):
    extra_links = Counter([("A003", "B004"), ("A006", "B007")])
    assert (
        collect_multiset(
            phonolink.link(*encoded, "NCID", on=["street_name", "last_name"])
        )
        == EXPECTED_LINKS + extra_links
    )


@pytest.mark.parametrize("on", [[], ["NCID"], ["birth_age"], ["nope"]])
def test_link_rejects_invalid_join_keys(encoded, on):
    with pytest.raises(ValueError):
        phonolink.link(encoded[0], encoded[1].drop("birth_age"), "NCID", on)


def test_recover_matches_supports_semi_and_left_joins(spark, encoded):
    links_df = create_local_table(
        spark,
        [*EXPECTED_LINKS, (DECOY_ID, "B001"), (None, None)],
        "left_id string, right_id string",
    )

    def recover(**options):
        return phonolink.recover_matches(
            encoded[0], links_df, link_id_col="left_id", **options
        )

    assert ids(recover()) == ["007", "A001", "A002"]
    assert ids(recover(how="left")) == ["007", "A001", "A001", "A002", "A003", "A006"]
    assert recover(keep_id=False).columns == list(phonolink.ATTRIBUTES)
    with pytest.raises(ValueError, match="how"):
        recover(how="inner")
    with pytest.raises(ValueError, match="linkage result"):
        phonolink.recover_matches(encoded[0], links_df)


def test_part_files_and_exchange_file_match_and_overwrite_previous_output(
    spark, owners
):
    owner = owners[0]
    for noise, n_rows in ((100, 10), (50, 7)):
        phonolink.encode_file(
            spark, owner.source, owner.workspace, "NCID", noise, exchange_file=True
        )
        header, *records = (
            Path(owner.workspace, "exchange.csv").read_text().splitlines()
        )
        parts = plain.read_part_lines(f"{owner.workspace}/encoded")
        assert header == HEADER.strip(",\n") and {part[0] for part in parts} == {header}
        assert records == [line for part in parts for line in part[1:]]
        assert len(records) == n_rows


def test_encode_file_writes_nothing_on_invalid_input(spark, owners):
    owner = owners[0]
    with pytest.raises(FileNotFoundError):
        phonolink.encode_file(
            spark, owner.source + ".gone", owner.workspace, "NCID", 10
        )
    with pytest.raises(ValueError):
        phonolink.encode_file(spark, owner.source, owner.workspace, "ncid", 10)
    assert not Path(owner.workspace).exists()


@pytest.mark.parametrize("multiline", [False, True])
def test_mismatched_column_order_fails_without_leaking_names_as_ids(
    spark, tmp_path, multiline
):
    source = tmp_path / "source"
    workspace = tmp_path / "workspace"
    source.mkdir()
    (source / "1.csv").write_text("id,name\n1,Smith\n")
    (source / "2.csv").write_text("name,id\nLee,2\n")
    with pytest.raises(plain.JOB_FAILURE_ERRORS):
        phonolink.encode_file(
            spark, str(source), str(workspace), "id", 0, multiline=multiline
        )
    assert not workspace.exists()


def test_header_only_file_produces_empty_table(spark, owners):
    owner = owners[0]
    Path(owner.source).write_text(HEADER)
    phonolink.encode_file(
        spark, owner.source, owner.workspace, "NCID", 10, exchange_file=True
    )
    assert phonolink.read_encoded(spark, owner.workspace).isEmpty()
    assert Path(owner.workspace, "exchange.csv").read_text() == HEADER[1:]


def test_restart_resumes_after_last_completed_stage(
    spark, owners, tmp_path, monkeypatch
):
    def run(run_id):
        phonolink.run_exchange(
            spark, *owners, f"{tmp_path}/linker", "Demo", "NCID", 50, run_id=run_id
        )

    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exchange, "link_project", interrupt)
        run("first")
    Path(owners[0].source).write_text(HEADER + FILE_A.splitlines()[0])

    run("first")
    assert ids(phonolink.read_matches(spark, owners[0].workspace, "DEMO")) == [
        "007",
        "A001",
        "A002",
    ]
    assert ids(phonolink.read_matches(spark, owners[1].workspace, "demo")) == [
        "B001",
        "B002",
        "B003",
        "B006",
    ]
    run("second")
    assert ids(phonolink.read_matches(spark, owners[1].workspace, "Demo")) == [
        "B001",
        "B002",
    ]


def test_tolerant_exchange_with_keyed_digests_allows_one_mismatched_attribute(
    spark, owners, tmp_path
):
    # Dummy secret for testing only.
    phonolink.run_exchange(
        spark,
        *owners,
        str(tmp_path),
        "Demo",
        "NCID",
        50,
        secret="made-up",
        method="tolerant",
    )
    near_links = Counter(
        [("A003", "B004", "5", "first_name"), ("A006", "B007", "5", "birth_age")]
    )
    exact_links = Counter((*pair, "6", None) for pair in EXPECTED_LINKS)
    assert (
        collect_multiset(phonolink.read_links(spark, str(tmp_path), "Demo"))
        == exact_links + near_links
    )
    assert ids(phonolink.read_matches(spark, owners[0].workspace, "Demo")) == [
        "007",
        "A001",
        "A002",
        "A003",
        "A006",
    ]


@pytest.mark.parametrize("method", exchange.LINK_METHODS)
def test_exchange_supports_arbitrary_column_names(spark, owners, tmp_path, method):
    columns = ["the.id", "last name", "first`name", "signature", "key", "value", "it's"]
    for owner, text in zip(owners, (FILE_A, FILE_B)):
        Path(owner.source).write_text(",".join(["", *columns]) + "\n" + text)
    phonolink.run_exchange(
        spark, *owners, str(tmp_path), "Demo", "the.id", 50, method=method
    )
    matches_df = phonolink.read_matches(spark, owners[0].workspace, "Demo")
    near_match_ids = ["A003", "A006"] if method == "tolerant" else []
    assert matches_df.columns == columns and sorted(
        row[0] for row in matches_df.collect()
    ) == ["007", "A001", "A002", *near_match_ids]
    assert phonolink.publish_exchange_file(spark, owners[0].workspace).count() == 7


def test_link_groups_expand_to_pairwise_links(spark, odd_dir):
    encoded_dfs = [
        phonolink.encode_dataset(df, "ncid", 50, NAME_ATTRIBUTES, "s")
        for df in read_left_and_right(spark, odd_dir)
    ]
    group_rows = phonolink.link_in_groups(*encoded_dfs, "ncid").collect()
    expanded_pairs = {
        (x.left_id, y.right_id)
        for x in group_rows
        for y in group_rows
        if x.link_group == y.link_group
    }
    assert expanded_pairs == set(
        collect_multiset(phonolink.link(*encoded_dfs, "ncid"))
    ) and len(group_rows) < len(expanded_pairs)


def test_owners_must_not_share_a_seed(spark, tmp_path):
    owners = [
        phonolink.Owner("unused.csv", f"{tmp_path}/{name}", seed="s") for name in "ab"
    ]
    with pytest.raises(ValueError, match="seeds"):
        phonolink.run_exchange(spark, *owners, str(tmp_path), "Demo", "NCID", 10)


def test_links_and_recovers_misspelled_part_names(spark, small_dir):
    # Simulate two owners with overlapping rows, one of them with misspelled names.
    parts_df = spark.read.parquet(f"{small_dir}/part.parquet").select(
        "p_partkey", "p_name", "p_type", "p_size"
    )
    misspelled_df = parts_df.withColumn("p_name", F.translate("p_name", "i", "y"))
    left_df = phonolink.encode_dataset(
        parts_df.filter("p_partkey % 3 <> 0"), "p_partkey", 10, seed="a"
    )
    right_df = phonolink.encode_dataset(
        misspelled_df.filter("p_partkey % 3 <> 1"), "p_partkey", 10, seed="b"
    )
    links_df = phonolink.link(left_df, right_df, "p_partkey")
    assert (left_df.count(), links_df.count()) == (146, 78)
    assert (
        phonolink.recover_matches(left_df, links_df, link_id_col="left_id").count()
        == 73
    )


def test_cli_runs_exchange_step_by_step(spark, owners, tmp_path, capsys):
    def run_cli(*args):
        return cli.main(list(map(str, args)), spark)

    # Dummy secret for testing only.
    (tmp_path / "secret").write_text("not-a-real-secret\n")
    left_workspace, right_workspace = (owner.workspace for owner in owners)
    for owner in owners:
        assert run_cli("ingest", owner.source, owner.workspace, "people") == 0
        options = ["--id", "NCID", "--noise", 50, "--secret-file", tmp_path / "secret"]
        assert (
            run_cli(
                "encode", f"{owner.workspace}/input/people", owner.workspace, *options
            )
            == 0
        )
    assert run_cli("publish", left_workspace) == 0
    assert (
        run_cli(
            "link",
            left_workspace,
            right_workspace,
            left_workspace,
            "Demo",
            "--id",
            "NCID",
        )
        == 0
    )
    assert run_cli("recover", left_workspace, "Demo", "--link-id", "left_id") == 0
    assert run_cli("catalog", f"{left_workspace}/input") == 0
    assert run_cli("recover", left_workspace, "../x") == 2

    assert ids(phonolink.read_matches(spark, left_workspace, "Demo")) == [
        "007",
        "A001",
        "A002",
    ]
    published_csv = Path(left_workspace, "exchange.csv").read_text()
    assert (
        plain.sha("S530") not in published_csv
        and "not-a-real-secret" not in published_csv
    )
    captured = capsys.readouterr()
    assert "people: NCID, last_name" in captured.out and "project name" in captured.err


def test_cli_recovers_matches_from_external_link_results(spark, owners, tmp_path):
    source = owners[0].source
    workspace = owners[0].workspace
    links_csv = "project_name,ncid,partner_code,partner_ncid,linked_at\nDEMO,007,b,B006,\nDemo,Fake Index,b,B001,\n"
    (tmp_path / "links.csv").write_text(links_csv)
    assert (
        cli.main(
            [
                "encode",
                source,
                workspace,
                "--id",
                "NCID",
                "--noise",
                "20",
                "--lifelike",
            ],
            spark,
        )
        == 0
    )
    assert cli.main(["top-up", workspace, "--id", "NCID", "--noise", "100"], spark) == 0
    assert cli.main(["import-links", source, workspace], spark) == 2
    assert cli.main(["import-links", f"{tmp_path}/links.csv", workspace], spark) == 0
    assert cli.main(["recover", workspace, "Demo", "--link-id", "ncid"], spark) == 0
    assert ids(phonolink.read_encoded(spark, workspace)).count(DECOY_ID) == 5
    assert ids(phonolink.read_matches(spark, workspace, "Demo")) == ["007"]


def test_cli_runs_full_exchange_and_builtin_query(spark, owners, tmp_path, small_dir):
    left, right = owners
    owner_args = [
        "--left",
        left.source,
        left.workspace,
        "--right",
        right.source,
        right.workspace,
    ]
    assert (
        cli.main(
            [
                "exchange",
                f"{tmp_path}/linker",
                "Demo",
                *owner_args,
                "--id",
                "NCID",
                "--noise",
                "0",
            ],
            spark,
        )
        == 0
    )
    assert (
        collect_multiset(
            phonolink.read_links(spark, f"{tmp_path}/linker", "Demo").drop("link_group")
        )
        == EXPECTED_LINKS
    )
    assert (
        cli.main(
            ["query", "noise_budget", small_dir, "--output", f"{tmp_path}/budget"],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/budget").count() == 10


def test_cli_and_docs_describe_every_query(capsys):
    assert cli.main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == cli.get_query_registry().keys()
        and "None" not in descriptions.values()
    )
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [
        name
        for name, description in descriptions.items()
        if f"| `{name}` | {description} |" not in docs
    ] == []

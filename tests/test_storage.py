import csv
import shutil
import subprocess
import sys
from collections import Counter
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import phonolink
from phonolink import runtime
from phonolink.functions.csv_text import as_field
from phonolink.runtime import create_local_table
from phonolink.sources import csv_files, files, upserts, workspace
from phonolink.sources.upserts import UpsertTable
from tests import plain
from tests.plain import JOB_FAILURE_ERRORS, collect_multiset, with_failing_column

# Synthetic values covering CSV quoting, escaping, encoding and null handling.
EDGE_CASE_CELLS = [
    "007",
    "NA",
    "null",
    " x ",
    " ",
    '"',
    'a,"b"',
    "\\",
    '\\"',
    "#x",
    "a\nb",
    "a\r\nb",
    "\r",
    "é😀",
    None,
]


@pytest.mark.parametrize("width", [1, 3])
def test_csv_round_trip_preserves_values(spark, tmp_path, width):
    schema = ", ".join(
        ["`last.name` string", "`first name` string", '`a,"b` string'][:width]
    )
    table = create_local_table(
        spark, [(cell,) * width for cell in EDGE_CASE_CELLS], schema
    )
    phonolink.write_encoded(table, f"{tmp_path}/odd [name]")
    stored = phonolink.read_encoded(spark, f"{tmp_path}/odd [name]")
    assert stored.columns == table.columns and collect_multiset(
        stored
    ) == collect_multiset(table)


def test_ragged_records_are_padded_or_truncated(spark, tmp_path):
    (tmp_path / "x.csv").write_text(',id,name\n0,007,""\n\n1,NA\n2, ,Lee,extra\n')
    records = phonolink.read_records(spark, f"{tmp_path}/x.csv")
    assert records.dtypes == [("_c0", "string"), ("id", "string"), ("name", "string")]
    assert collect_multiset(records) == Counter(
        [("0", "007", None), ("1", "NA", None), ("2", " ", "Lee")]
    )


@pytest.fixture(params=["copying", "relinking", "one writer"])
def store(request, tmp_path, configure):
    """Return the URI of ``tmp_path`` on a file system that uses the parametrized file concatenation strategy."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    if request.param == "relinking":
        configure(
            {
                "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                "fs.file.impl.disable.cache": "true",
            }
        )
    if request.param == "one writer":
        configure(
            {
                "fs.viewfs.mounttable.store.link./data": tmp_path.as_uri(),
                "fs.viewfs.impl.disable.cache": "true",
            }
        )
        return "viewfs://store/data"
    return str(tmp_path)


@pytest.mark.parametrize("keep_parts", [False, True])
def test_compacted_file_has_one_header_and_preserves_order(
    spark, tmp_path, store, keep_parts
):
    rows = [(f"{n * 37 % 200:03}", EDGE_CASE_CELLS[n % 14]) for n in range(200)]
    table = create_local_table(spark, rows, "k string, `é,b` string")
    (tmp_path / "out.csv").write_text("earlier")
    if keep_parts:
        csv_files.write_csv(table.orderBy("k"), f"{store}/parts 1%")
        csv_files.merge_part_files(
            spark, f"{store}/parts 1%", table.columns, f"{store}/out.csv"
        )
        assert sum(
            len(part) - 1 for part in plain.read_csv_parts(tmp_path / "parts 1%")
        ) == len(rows)
    else:
        phonolink.compact_csv(table, f"{store}/out.csv", order_by=["k"])
    with open(tmp_path / "out.csv", newline="") as file:
        assert list(map(tuple, csv.reader(file))) == [("k", "é,b"), *sorted(rows)]
    assert not list(tmp_path.glob("_staging*"))


def test_multi_table_write_puts_table_header_in_every_part_file(spark, tmp_path):
    cells = [
        cell for cell in EDGE_CASE_CELLS if cell and not set(cell) & set("\r\n")
    ] + ["a\0b"]
    table_specs = {
        1: (["n", 'a,"b"'], 45_000),
        2: (["#", " x "], 20),
        3: (["only", "header"], 0),
    }
    rows = [
        (key, n, cells[n % len(cells)])
        for key, (_, n_rows) in table_specs.items()
        for n in range(n_rows)
    ]
    tables = [(key, *spec) for key, spec in table_specs.items()]
    csv_files.replace_tables(
        create_local_table(spark, rows, "key long, n int, cell string"),
        create_local_table(
            spark, tables, "key long, header array<string>, n_rows long"
        ),
        str(tmp_path),
        "key",
        line=F.concat_ws(",", as_field(F.col("cell")), "n"),
        order=F.col("n"),
    )
    for key, (header, n_rows) in table_specs.items():
        parts = list(plain.read_csv_parts(tmp_path / f"key={key}"))
        records = [[(key, int(n), cell) for cell, n in part[1:]] for part in parts]
        assert [part[0] for part in parts] == [header] * (
            n_rows // runtime.MIN_ROWS_PER_TASK + 1
        )
        assert all(part == sorted(part) for part in records)
        assert sorted(chain(*records)) == [row for row in rows if row[0] == key]


def test_failed_compaction_preserves_existing_file(spark, tmp_path):
    (tmp_path / "out.csv").write_text("earlier")
    with pytest.raises(JOB_FAILURE_ERRORS):
        phonolink.compact_csv(
            with_failing_column(spark.range(3), "id"), f"{tmp_path}/out.csv"
        )
    assert (tmp_path / "out.csv").read_text() == "earlier"


def test_catalog_lists_csv_files_and_part_file_directories(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    file_contents = {
        "a.csv": ",id,name\n" + "0,1,Lee\n" * 1000,
        "b +%20[é].CSV": '\n  \nid,"street, unit",id,\r\n1,2,3,4\r\n',
        "marked.csv": "﻿id\n",
        "empty.csv": "",
        "c.txt": "id\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    csv_files.write_csv(
        spark.range(50).selectExpr("id AS _c0", "id AS `x.y`"), f"{tmp_path}/parts"
    )
    assert dict(phonolink.catalog(spark, str(tmp_path)).collect()) == {
        "a.csv": ["id", "name"],
        "b +%20[é].CSV": ["id", "street, unit", "id", ""],
        "marked.csv": ["id"],
        "empty.csv": [],
        "parts": ["x.y"],
    }


def test_ingest_accepts_only_csv_files_with_matching_headers(spark, tmp_path):
    source = tmp_path / "source"
    root = f"{tmp_path}/workspace"
    source.mkdir()
    for name, record in (("a.csv", "0,007"), ("b.CSV", "1,NA"), ("c.txt", "2,other")):
        (source / name).write_text(f",id\n{record}\n")
    phonolink.ingest(spark, str(source), root, "people")
    assert collect_multiset(phonolink.read_input(spark, root, "people")) == Counter(
        [("0", "007"), ("1", "NA")]
    )
    assert {part[0] for part in plain.read_part_lines(f"{root}/input/people")} == {
        ",id"
    }

    with pytest.raises(FileNotFoundError):
        phonolink.ingest(spark, f"{source}/c.txt", root, "people")
    with pytest.raises(ValueError, match="table name"):
        phonolink.ingest(spark, str(source), root, "../people")
    with pytest.raises(ValueError, match="before it is read"):
        phonolink.ingest(spark, f"{root}/input/people/", root, "people")
    (source / "d.csv").write_text("name,id\nLee,3\n")
    with pytest.raises(JOB_FAILURE_ERRORS):
        phonolink.ingest(spark, str(source), root, "mixed")


def test_empty_result_overwrites_matches_and_partial_writes_are_not_readable(
    spark, tmp_path
):
    root, df = str(tmp_path), spark.range(3)
    phonolink.write_matches(df, root, "Demo")
    phonolink.write_matches(df, root, "007")
    phonolink.write_matches(df.limit(0), root, "DEMO")
    assert plain.read_part_lines(f"{workspace.matches_root(root)}/project=demo") == [
        ['"id"']
    ]
    assert phonolink.read_matches(spark, root, "007").count() == 3
    with pytest.raises(JOB_FAILURE_ERRORS):
        phonolink.write_matches(with_failing_column(df, "id"), root, "new")
    with pytest.raises(FileNotFoundError, match="no complete matches"):
        phonolink.read_matches(spark, root, "new")


def test_failed_write_leaves_published_table_readable(spark, tmp_path):
    root = str(tmp_path)
    phonolink.write_encoded(spark.range(3), root)
    with pytest.raises(JOB_FAILURE_ERRORS):
        phonolink.write_encoded(with_failing_column(spark.range(5), "id"), root)
    assert phonolink.read_encoded(spark, root).count() == 3
    phonolink.write_encoded(
        phonolink.read_encoded(spark, root).filter("id <> '1'"), root
    )
    assert collect_multiset(phonolink.read_encoded(spark, root)) == Counter(
        [("0",), ("2",)]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["encoded"]


def test_interrupted_commit_blocks_reads_and_keeps_new_part_files(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    original_move_into = files.HadoopFiles.move_into

    def fail_after_first_part(self, parts, folder):
        original_move_into(self, parts[:1], folder)
        raise InterruptedError

    phonolink.write_links(spark.range(3), root, "p")
    monkeypatch.setattr(files.HadoopFiles, "move_into", fail_after_first_part)
    with pytest.raises(InterruptedError):
        phonolink.write_links(spark.range(8, numPartitions=4), root, "p")
    with pytest.raises(FileNotFoundError, match="no complete linkage result"):
        phonolink.read_links(spark, root, "p")
    assert (
        sum(len(path.read_text().split()) - 1 for path in tmp_path.rglob("part-*")) == 8
    )


def test_received_file_is_read_in_multiple_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "encoded").mkdir()
    (tmp_path / "encoded/theirs.csv").write_text("id,name\n" + "1,abc\n" * 1000)
    received = phonolink.read_encoded(spark, str(tmp_path))
    assert (
        received.count() == 1000
        and received.select(F.spark_partition_id()).distinct().count() > 4
    )


def test_part_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,Kim\n")
    (tmp_path / "b.csv").write_text("name,id\nLee,2\n")
    with pytest.raises(JOB_FAILURE_ERRORS):
        phonolink.encode_dataset(phonolink.read_records(spark, str(tmp_path)), "id", 0)


def test_upserts_keep_latest_row_across_snapshots_and_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "SNAPSHOT_EVERY", 3)
    schema = "k string, version int"
    table, expected = (
        UpsertTable(spark, f"{tmp_path}/table", schema, ["k"], ["version"]),
        {},
    )
    for batch in (
        [("a", 5), ("b", 1)],
        [("a", 2)],
        [],
        [("b", 7), ("c", 1)],
        [("b", 7)],
        [("c", 0)],
        [("a", 6)],
    ):
        with pytest.raises(JOB_FAILURE_ERRORS):
            table.upsert(
                with_failing_column(
                    spark.range(1).selectExpr("'a' AS k", "99 AS version"), "k"
                )
            )
        assert dict(table.read().collect()) == expected
        table.upsert(create_local_table(spark, batch, schema))
        expected |= {key: max(version, expected.get(key, 0)) for key, version in batch}
    assert collect_multiset(table.read()) == Counter(expected.items())

    shutil.copytree(tmp_path / "table/commit-6", tmp_path / "trimmed/commit-6")
    trimmed = UpsertTable(spark, f"{tmp_path}/trimmed", schema, ["k"], ["version"])
    trimmed.upsert(create_local_table(spark, [("d", 1)], schema))
    assert dict(trimmed.read().collect()) == expected | {"d": 1}


def create_fake_session(master, checkpoint_dir):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        ),
        recorded_dirs,
    )


def test_checkpoint_dir_comes_from_cluster_config():
    session, recorded_dirs = create_fake_session("yarn", "hdfs:///shared")
    assert runtime.get_checkpoint_dir(session) == "hdfs:///shared"
    assert recorded_dirs == ["hdfs:///shared"]


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = runtime.materialize(spark.range(3))
    assert runtime.get_checkpoint_dir(spark) in materialized_df.inputFiles()[0]
    runtime.release_materialized(external_df, materialized_df)
    assert external_df.count() == 3 and not files.HadoopFiles(spark).exists(
        materialized_df.inputFiles()[0]
    )


def test_scratch_scope_deletes_intermediates_and_keeps_result(spark):
    with runtime.scratch_scope() as keep:
        intermediate = runtime.materialize(spark.range(3))
        result = keep(intermediate.filter("id > 0"))
    assert result.count() == 2 and not files.HadoopFiles(spark).exists(
        intermediate.inputFiles()[0]
    )


def test_staged_plaintext_files_are_deleted_on_application_exit(tmp_path, small_dir):
    script = f"""
from phonolink import build_session
from phonolink.queries.inputs import exported_owner
spark = build_session(settings={{"spark.master": "local[1]", "spark.checkpoint.dir": "{tmp_path}"}})
print(exported_owner(spark, "{small_dir}", "a").source)
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
    )
    assert str(tmp_path) in result.stdout.decode() and not list(tmp_path.rglob("*.csv"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    session, _ = create_fake_session(master, None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(session)
    session, recorded_dirs = create_fake_session("local[2]", None)
    assert [runtime.get_checkpoint_dir(session)] == recorded_dirs


def test_one_failing_job_does_not_stop_the_others(spark):
    results = []

    def job(divisor):
        results.append(12 // divisor)

    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, job, [0, 1, 2])
    assert sorted(results) == [6, 12]

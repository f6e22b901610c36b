import csv
import re
import unicodedata
from collections import Counter
from itertools import chain, product
from pathlib import Path

import pytest

from phonolink.model import DECOY_ID
from phonolink.operators import requests as request_operators
from phonolink.operators.decoys import DECOY_DIGITS, DECOY_LETTERS
from phonolink.plans import intake
from phonolink.queries import uploads
from phonolink.queries.inputs import create_upload_folder
from phonolink.sources.tables import read_table
from phonolink.sources.uploads import UploadFolder
from phonolink.sources.workspace import input_path
from tests import plain
from tests.odd_tables import PERSON_HEADER
from tests.plain import collect_multiset, read_csv_parts
from tests.statements import assert_matches_sql


def safe_name(file_name):
    ascii_only = (
        unicodedata.normalize("NFKD", file_name).encode("ascii", "ignore").decode()
    )
    return re.sub(r"[^\w.-]", "", re.sub(r"[/\s]+", "_", ascii_only)).strip("._")


def expected_tables(data_dir, name_of=safe_name):
    """Map each stored file name to its latest upload's ID, header and padded records, parsed with ``csv``."""
    lines = sorted(
        plain.read_rows(data_dir, "upload_lines"), key=lambda line: line["line_no"]
    )
    tables = {}
    for upload in sorted(
        plain.read_rows(data_dir, "uploads"), key=lambda upload: upload["upload_id"]
    ):
        texts = [
            line["line_text"]
            for line in lines
            if line["upload_id"] == upload["upload_id"]
        ]
        texts = [text for text in texts if text.strip(" ")]
        header, *records = (
            csv.reader([texts[0].removeprefix("﻿"), *texts[1:]]) if texts else [[]]
        )
        padded = [
            tuple((record + [""] * len(header))[: len(header)]) for record in records
        ]
        tables[name_of(upload["file_name"])] = (upload["upload_id"], header, padded)
    return {
        name: table for name, table in tables.items() if name.lower().endswith(".csv")
    }


def test_ingest_preserves_records_and_is_idempotent(spark, odd_dir, tmp_path):
    folder = create_upload_folder(spark, odd_dir)
    tables = expected_tables(odd_dir)
    for _ in range(2):
        intake.ingest_uploads(folder, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["input"]
    assert len(list((tmp_path / "input").iterdir())) == len(tables)
    for name, (_, header, records) in tables.items():
        parts = list(read_csv_parts(input_path(str(tmp_path), name)))
        assert all(part[:1] == ([header] if header else []) for part in parts)
        assert Counter(
            tuple(record) for part in parts for record in part[1:]
        ) == Counter(records)


def test_ingest_reports_table_statistics(spark, data_dir):
    expected = Counter(
        (
            name,
            upload_id,
            len(header),
            len(records),
            [*chain(*records)].count(""),
            len("".join(chain(*records))),
        )
        for name, (upload_id, header, records) in expected_tables(data_dir).items()
    )
    assert collect_multiset(uploads.ingest_uploads(spark, data_dir)) == expected


def test_only_header_is_dropped_across_chunks_and_splits(spark, odd_dir, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "2000",
        }
    )
    assert_matches_sql(
        uploads.read_upload_records(spark, odd_dir), "read_upload_records", odd_dir
    )


def test_reads_raw_file_placed_in_upload_folder(spark, tmp_path):
    folder = UploadFolder(spark, str(tmp_path))
    Path(folder.path_of(7)).mkdir(parents=True)
    Path(folder.path_of(7), "as received").write_bytes(
        '\ufeff\r\nname,id\r\n"Lee, Jo",007\r\nname,id'.encode()
    )
    folder.announce(plain.create_table_df(spark, "uploads", [(7, "roll.csv", None)]))
    records = intake.read_upload_records(folder, ["id", "name"])
    assert collect_multiset(records) == Counter(
        [("roll.csv", "007", "Lee, Jo"), ("roll.csv", "id", "name")]
    )


def test_rerun_completes_requests_without_duplicating_rows(
    spark, odd_dir, tmp_path, monkeypatch
):
    requests = read_table(spark, odd_dir, "encode_requests")
    folder = create_upload_folder(spark, odd_dir)
    original_replace_tables = intake.replace_tables

    def fail_after_partial_write(rows, *args, **kwargs):
        original_replace_tables(rows.limit(1), *args, **kwargs)
        raise InterruptedError

    intake.run_encode_requests(
        requests.filter("request_id < 24"), folder, str(tmp_path), run_id="night"
    )
    completed_parts = set(Path(intake.request_path(tmp_path, 23)).glob("part-*"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(intake, "replace_tables", fail_after_partial_write)
        intake.run_encode_requests(requests, folder, str(tmp_path), run_id="night")

    report = intake.run_encode_requests(requests, folder, str(tmp_path), run_id="night")
    assert_matches_sql(report, "run_encode_requests", odd_dir)
    assert completed_parts and completed_parts == set(
        Path(intake.request_path(tmp_path, 23)).glob("part-*")
    )
    output_dirs = sorted(
        str(path) for path in (tmp_path / "encoded").iterdir() if path.is_dir()
    )
    assert output_dirs == [
        intake.request_path(tmp_path, request_id) for request_id in (21, 23, 24)
    ]
    assert list(read_csv_parts(output_dirs[0])) == [[PERSON_HEADER]]
    ((header, *records),) = read_csv_parts(output_dirs[2])
    assert header == ["ncid", "NCID", "last_name", "a.b", "c, `d`", "_c0"]
    assert {record[0] for record in records} == {"other", "ncid", DECOY_ID}
    assert all(
        re.fullmatch("[0-9a-f]{64}", cell) for record in records for cell in record[1:]
    )
    assert (
        len(records)
        == report.filter("request_id = 24")
        .selectExpr("n_records + n_decoys")
        .first()[0]
    )


def test_new_run_with_secret_overwrites_all_unkeyed_digests(spark, odd_dir, tmp_path):
    def run_and_collect_digests(**kwargs):
        intake.run_encode_requests(requests, folder, str(tmp_path), **kwargs)
        return set(
            re.findall(
                "[0-9a-f]{64}",
                "".join(path.read_text() for path in tmp_path.rglob("part-*.csv")),
            )
        )

    requests = read_table(spark, odd_dir, "encode_requests")
    folder = create_upload_folder(spark, odd_dir)
    # The secret is a dummy test value.
    unkeyed_digests = run_and_collect_digests()
    keyed_digests = run_and_collect_digests(secret="made-up")
    assert unkeyed_digests and keyed_digests and not unkeyed_digests & keyed_digests


def test_each_request_gets_its_own_digests_and_decoys(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(request_operators, "DECOYS_PER_BLOCK", 3)
    requests = read_table(spark, small_dir, "encode_requests")
    report = intake.run_encode_requests(
        requests, create_upload_folder(spark, small_dir), str(tmp_path)
    )
    completed_requests = (
        report.filter("status = 'done'").join(requests, "request_id").collect()
    )
    tables = expected_tables(small_dir, name_of=str)
    decoy_digests = {
        plain.sha("".join(code)) for code in product(DECOY_LETTERS, *[DECOY_DIGITS] * 3)
    }
    assert max(request.n_decoys for request in completed_requests) > 10

    for request in completed_requests:
        _, header, records = tables[request.source_file.file_name]
        columns = list(
            dict.fromkeys([request.matching_field, *request.source_file.column_names])
        )
        projected_rows = [
            [record[header.index(name)] for name in columns] for record in records
        ]
        usable_rows = [
            cells for cells in projected_rows if all(cells) and cells[0] != DECOY_ID
        ]
        expected = Counter(
            (cells[0], *[plain.sha(plain.code(cell)) for cell in cells[1:]])
            for cells in usable_rows
        )

        ((written_header, *rows),) = read_csv_parts(
            intake.request_path(tmp_path, request.request_id)
        )
        decoys = [row[1:] for row in rows if row[0] == DECOY_ID]
        assert written_header == columns
        assert Counter(tuple(row) for row in rows if row[0] != DECOY_ID) == expected
        assert len(decoys) == len(usable_rows) * int(request.noise) // 100
        assert all(
            len(decoy) == len(columns) - 1 and set(decoy) <= decoy_digests
            for decoy in decoys
        )

from collections import Counter
from datetime import datetime, timedelta

import pytest

import phonolink
from phonolink.plans import projects
from phonolink.runtime import create_local_table
from phonolink.sources.files import HadoopFiles
from tests import plain
from tests.odd_tables import START_TIME
from tests.plain import collect_multiset


def create_links_df(spark, *rows):
    return plain.create_table_df(
        spark,
        "link_results",
        [(project, ncid, "a", partner, START_TIME) for project, ncid, partner in rows],
    )


def read_linked_ids(spark, root, project):
    return sorted(
        row.ncid for row in phonolink.read_links(spark, root, project).collect()
    )


def test_import_overwrites_only_imported_project_partitions(spark, tmp_path):
    root = f"{tmp_path}/workspace"
    projects.import_link_results(
        create_links_df(
            spark, ("Demo", "1", "x"), ("007", "007", "x"), ("7", "7", "x")
        ),
        root,
    )
    projects.import_link_results(
        create_links_df(
            spark, ("DEMO", "2", "x"), ("demo", "2", "x"), ("../x", "3", "x")
        ),
        root,
    )
    assert [
        read_linked_ids(spark, root, project) for project in ("Demo", "007", "7")
    ] == [["2", "2"], ["007"], ["7"]]
    rejected_df = projects.read_link_results(spark, root).filter(
        f"project = '{projects.REJECTED_FOLDER}'"
    )
    assert collect_multiset(rejected_df.select("project_name", "ncid")) == {
        ("../x", "3"): 1
    }
    assert all(
        path.is_relative_to(f"{root}/links")
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_import_preserves_microsecond_precision(spark, tmp_path):
    linked_at = START_TIME + timedelta(microseconds=123_456)
    projects.import_link_results(
        plain.create_table_df(
            spark, "link_results", [("Demo", "1", "a", "2", linked_at)]
        ),
        str(tmp_path),
    )
    assert (
        datetime.fromisoformat(
            phonolink.read_links(spark, str(tmp_path), "Demo").first().linked_at
        )
        == linked_at
    )


def test_erasure_purges_deleted_ids_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path)
    link_rows = [(project, "1", "gone") for project in ("Demo", "only", None)]
    link_rows += [("Demo", "2", "back"), ("calm", "3", "x")]
    projects.import_link_results(create_links_df(spark, *link_rows), root)
    unaffected_files = set(tmp_path.glob("links/project=calm/part-*"))
    change_events = [
        ("delete", "gone", 1),
        ("update", "gone", 0),
        ("delete", "back", 0),
        ("update", "back", 0),
    ]
    changes_df = plain.create_table_df(
        spark,
        "person_changes",
        [
            (
                change_id,
                "a",
                operation,
                ncid,
                *[None] * 6,
                START_TIME + timedelta(day),
                START_TIME,
            )
            for change_id, (operation, ncid, day) in enumerate(change_events)
        ],
    )

    report_df = projects.erase_deleted_persons(changes_df, root)
    assert collect_multiset(report_df) == Counter(
        [("demo", 1, 1, 1), ("only", 0, 1, 1), ("", 0, 1, 1), ("calm", 1, 0, 0)]
    )
    assert not any(
        b"gone" in path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert [read_linked_ids(spark, root, project) for project in ("demo", "only")] == [
        ["2"],
        [],
    ]
    assert unaffected_files == set(tmp_path.glob("links/project=calm/part-*"))
    assert collect_multiset(
        projects.erase_deleted_persons(changes_df, root)
    ) == Counter([("demo", 1, 0, 0), ("calm", 1, 0, 0)])


@pytest.mark.parametrize("method, n_rows, n_kept", [("pairs", 5, 2), ("groups", 4, 2)])
def test_erasure_purges_exchange_results_and_invalidates_matches(
    spark, tmp_path, method, n_rows, n_kept
):
    (tmp_path / "a.csv").write_text("id,name\na-gone,Lee\na2,Lee\na3,Kim\n")
    (tmp_path / "b.csv").write_text("id,name\nb-gone,Lea\nb2,Lee\nb3,Kim\n")
    left, right = (
        phonolink.Owner(f"{tmp_path}/{code}.csv", f"{tmp_path}/{code}") for code in "ab"
    )
    linker_dir = f"{tmp_path}/linker"
    phonolink.run_exchange(
        spark, left, right, linker_dir, "Own", "id", 0, method=method
    )
    projects.import_link_results(
        create_links_df(spark, ("imported", "1", "a-gone")), linker_dir
    )
    deletes = [
        (change_id, code, "delete", f"{code}-gone", *[None] * 6, START_TIME, START_TIME)
        for change_id, code in enumerate("ab")
    ]
    changes_df = plain.create_table_df(spark, "person_changes", deletes)

    with pytest.raises(ValueError, match="name the owners"):
        projects.erase_deleted_persons(changes_df, linker_dir)
    report_df = projects.erase_deleted_persons(
        changes_df, linker_dir, ["a", "b"], [left.workspace, right.workspace]
    )
    assert collect_multiset(report_df) == Counter(
        [("own", n_kept, n_rows - n_kept, 2), ("imported", 0, 1, 1)]
    )
    remaining_df = phonolink.read_links(spark, linker_dir, "own").select(
        "left_id", "right_id"
    )
    assert collect_multiset(remaining_df) == Counter([("a2", "b2"), ("a3", "b3")])
    result_files = [
        *tmp_path.glob("linker/**/*.csv"),
        *tmp_path.glob("*/matched/**/*.csv"),
    ]
    assert not any("gone" in path.read_text() for path in result_files)
    with pytest.raises(FileNotFoundError):
        phonolink.read_matches(spark, left.workspace, "own")


@pytest.fixture
def serve(spark, tmp_path):
    usable_df = create_local_table(
        spark, [("1", "x"), ("2", "y")], "ncid string, last_name string"
    )

    def run(project_by_request_id, *link_rows, run_id=None):
        requests_df = plain.create_table_df(
            spark,
            "recover_requests",
            [(n, name, START_TIME) for n, name in project_by_request_id.items()],
        )
        return collect_multiset(
            projects.serve_requests(
                requests_df,
                usable_df,
                create_links_df(spark, *link_rows),
                str(tmp_path),
                run_id,
            )
        )

    return run


def test_new_request_overwrites_previous_matches_even_when_empty(
    spark, tmp_path, serve
):
    serve(
        {1: "Demo", 2: "other"},
        ("demo", "1", "x"),
        ("other", "2", "x"),
        ("unasked", "2", "x"),
    )
    responses = serve({3: "DEMO", 4: "a/b"}, ("other", "1", "x"))
    assert responses == Counter(
        [(3, "empty", "demo", 0, 0), (4, "refused", None, None, None)]
    )
    assert plain.read_part_lines(tmp_path / "matched/project=demo") == [
        ["ncid,last_name"]
    ]
    assert collect_multiset(phonolink.read_matches(spark, str(tmp_path), "other")) == {
        ("2", "y"): 1
    }
    assert sorted(path.name for path in tmp_path.glob("matched/project=*")) == [
        "project=demo",
        "project=other",
    ]


def test_repeated_request_uses_current_links(serve):
    assert serve({1: "Demo"}, ("demo", "1", "x"), ("demo", "2", "x")) == {
        (1, "matched", "demo", 2, 2): 1
    }
    assert serve({1: "Demo"}) == {(1, "empty", "demo", 0, 0): 1}


def test_restart_processes_only_incomplete_projects(
    spark, tmp_path, serve, monkeypatch
):
    link_rows = [("first", "1", "x"), ("second", "2", "x")]
    serve({1: "first"}, *link_rows, run_id="night")
    committed_files = set(tmp_path.glob("matched/project=first/part-*"))
    original_leave_receipt = HadoopFiles.leave_receipt

    def fail_on_completion_marker(files, folder, tag):
        if tag == "complete":
            raise InterruptedError
        original_leave_receipt(files, folder, tag)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFiles, "leave_receipt", fail_on_completion_marker)
        serve({1: "first", 2: "second"}, *link_rows, run_id="night")
    with pytest.raises(FileNotFoundError):
        phonolink.read_matches(spark, str(tmp_path), "second")

    responses = serve({1: "first", 2: "second"}, *link_rows, run_id="night")
    assert responses == Counter(
        [(1, "matched", "first", 1, 1), (2, "matched", "second", 1, 1)]
    )
    assert collect_multiset(phonolink.read_matches(spark, str(tmp_path), "second")) == {
        ("2", "y"): 1
    }
    assert committed_files == set(tmp_path.glob("matched/project=first/part-*"))

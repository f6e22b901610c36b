import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from phonolink.operators import changes
from phonolink.operators.records import union_owners
from phonolink.plans.maintenance import EncodedTable, LinkTable
from phonolink.queries.inputs import read_owner_tables
from phonolink.sources.tables import read_table
from tests import odd_tables, plain
from tests.plain import collect_multiset
from tests.statements import assert_matches_sql


def test_merge_handles_out_of_order_and_duplicate_batches(spark, odd_dir, tmp_path):
    table = EncodedTable(spark, str(tmp_path), "a")
    table.create(read_table(spark, odd_dir, "persons_a"))
    changes_df = read_table(spark, odd_dir, "person_changes").withColumn(
        "received_at", F.col("changed_at")
    )
    oldest_df, middle_df, newest_df = changes.split_by_arrival_time(changes_df, 3)
    for batch_df in (newest_df, oldest_df, middle_df, oldest_df):
        table.merge(batch_df)
    assert_matches_sql(table.read(), "merge_changes", odd_dir)


def test_failed_create_is_not_readable_and_can_be_retried(spark, odd_dir, tmp_path):
    table = EncodedTable(spark, str(tmp_path), "a")
    records_df = read_table(spark, odd_dir, "persons_a")
    with pytest.raises(plain.JOB_FAILURE_ERRORS):
        table.create(plain.with_failing_column(records_df, "last_name"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(records_df)
    with pytest.raises(FileExistsError):
        table.create(records_df.limit(0))
    assert table.read().count() == len(plain.read_usable_codes(odd_dir, "persons_a"))


def test_applying_link_delta_matches_full_recompute(spark, odd_dir, tmp_path):
    change_rows = sorted(
        plain.read_rows(odd_dir, "person_changes"),
        key=lambda row: (row["changed_at"], row["change_id"]),
    )

    def compute_final_state(owner):
        latest_changes = {
            row["ncid"]: row for row in change_rows if row["owner_code"] == owner
        }
        unchanged_rows = [
            row
            for row in plain.read_rows(odd_dir, f"persons_{owner}")
            if row["ncid"] not in latest_changes
        ]
        rows = unchanged_rows + [
            row for row in latest_changes.values() if row["change_kind"] != "delete"
        ]
        return [
            (row["ncid"], plain.encode_attributes(row))
            for row in rows
            if plain.is_usable(row)
        ]

    left = compute_final_state("a")
    right = compute_final_state("b")
    records_df = union_owners(read_owner_tables(spark, odd_dir))
    versions_df = changes.build_record_versions(
        records_df, read_table(spark, odd_dir, "person_changes")
    )
    table = LinkTable(spark, str(tmp_path))
    delta_df = changes.compute_link_delta(versions_df)
    table.add(changes.get_links_before_changes(versions_df))
    for _ in range(2):
        table.apply(delta_df)
    assert collect_multiset(table.read()) == Counter(
        {(a, b) for a, x in left for b, y in right if x == y}
    )


@pytest.mark.parametrize("chance_to_move", [0.02, 0.5])
def test_encoding_history_handles_record_spanning_many_partitions(
    spark, tmp_path, configure, chance_to_move
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    rng, rows, last_name = random.Random(2), [], "Lee"
    for change_id in range(400):
        if rng.random() < chance_to_move:
            last_name = rng.choice(["Lee", "Lea", "Smith", None])
        timestamp = odd_tables.START_TIME + timedelta(hours=change_id // 50)
        rows.append(
            (
                change_id,
                "a",
                "update",
                rng.choice("AHHHHHHZ"),
                last_name,
                *["x"] * 5,
                timestamp,
                timestamp,
            )
        )
    data_dir = odd_tables.write({"person_changes": rows + rows[::7]}, tmp_path)
    history_df = changes.encoded_history(read_table(spark, data_dir, "person_changes"))
    assert_matches_sql(history_df, "encoded_history", data_dir)

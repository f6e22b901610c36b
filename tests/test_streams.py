"""Test each stream with out-of-order input, a mid-batch failure and a restart."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from phonolink.queries.encoding import CHOSEN
from phonolink.runtime import SESSION_SETTINGS
from phonolink.sources.tables import read_table, stream_table
from phonolink.sources.uploads import UploadFolder
from phonolink.streaming import linking
from phonolink.streaming.changes import CurrentRecords, DailyDecoys, EncodedChangeFeed
from phonolink.streaming.linking import (
    StreamStaticLinks,
    StreamStreamLinks,
    MatchReleases,
)
from phonolink.streaming.uploads import EncodedUploads
from tests import plain
from tests.odd_tables import START_TIME
from tests.statements import assert_matches_sql


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Run a stream over three input batches. The second writes its output but fails before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        return original_foreach_batch(writer, process_then_fail)

    def run(write_batch, start_query):
        write_batch(0)
        start_query().awaitTermination()
        write_batch(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_query().awaitTermination()
        write_batch(2)
        start_query().awaitTermination()

    return run


@pytest.fixture
def replay(spark, odd_dir, tmp_path, run_with_a_stop):
    def run(name, start_query):
        rows = pq.read_table(f"{odd_dir}/{name}.parquet")
        source_dir = tmp_path / "inbox" / f"{name}.parquet"
        shuffled_indices = random.Random(4).sample(range(rows.num_rows), rows.num_rows)
        source_dir.mkdir(parents=True)
        run_with_a_stop(
            lambda batch_no: pq.write_table(
                rows.take(shuffled_indices[batch_no::3]),
                source_dir / f"{batch_no}.parquet",
            ),
            lambda: start_query(stream_table(spark, str(source_dir.parent), name)),
        )

    return run


def test_each_change_is_encoded_or_quarantined_exactly_once(
    spark, odd_dir, tmp_path, replay
):
    feed = EncodedChangeFeed(spark, f"{tmp_path}/out")
    replay("person_changes", feed.start)
    assert_matches_sql(feed.read(), "stream_encode_changes", odd_dir)
    processed_ids = [
        row.change_id for row in feed.read().union(feed.rejected()).collect()
    ]
    assert sorted(processed_ids) == sorted(
        {
            row.change_id
            for row in read_table(spark, odd_dir, "person_changes").collect()
        }
    )


def test_current_records_with_the_recommended_state_store(
    spark, odd_dir, tmp_path, replay, configure
):
    configure(
        {key: value for key, value in SESSION_SETTINGS.items() if "stateStore" in key}
    )
    records = CurrentRecords(spark, f"{tmp_path}/out")
    replay("person_changes", records.start)
    assert_matches_sql(records.read(), "stream_current_records", odd_dir)


def test_daily_counts_include_late_data_and_use_utc_days_in_any_time_zone(
    spark, odd_dir, tmp_path, replay, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    daily_decoys = DailyDecoys(spark, f"{tmp_path}/out", noise=10)
    replay("person_changes", daily_decoys.start)
    assert_matches_sql(daily_decoys.read(), "stream_daily_decoys", odd_dir)


def test_watermark_bounds_state_and_still_drops_late_duplicates(
    spark, odd_dir, tmp_path
):
    rows = pq.read_table(f"{odd_dir}/person_changes.parquet").sort_by("received_at")
    source_dir = tmp_path / "person_changes.parquet"
    midpoint = rows.num_rows // 2
    source_dir.mkdir()
    daily_decoys = DailyDecoys(spark, f"{tmp_path}/out", noise=10)
    for batch_no, batch in enumerate([rows[:midpoint], rows[midpoint:], rows]):
        pq.write_table(batch, source_dir / f"{batch_no}.parquet")
        query = daily_decoys.start(
            stream_table(spark, str(tmp_path), "person_changes").withWatermark(
                "received_at", "1 day"
            )
        )
        query.awaitTermination()
    assert_matches_sql(daily_decoys.read(), "stream_daily_decoys", odd_dir)
    (dedup_state,) = [
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert dedup_state.numRowsTotal < rows.num_rows / 10


def test_stream_static_join_emits_each_link_once(spark, odd_dir, tmp_path, replay):
    links = StreamStaticLinks(spark, f"{tmp_path}/out")
    replay(
        "person_changes",
        lambda changes: links.start(
            changes, "a", read_table(spark, odd_dir, "persons_b")
        ),
    )
    assert_matches_sql(links.read(), "stream_link_arrivals", odd_dir)


@pytest.mark.parametrize("shelf_span", [timedelta(days=1), linking.SHELF_SPAN])
def test_stream_stream_join_links_across_batches_and_time_buckets(
    spark, odd_dir, tmp_path, replay, monkeypatch, shelf_span
):
    monkeypatch.setattr(linking, "SHELF_SPAN", shelf_span)
    links = StreamStreamLinks(spark, f"{tmp_path}/out", within=timedelta(days=7))
    replay("person_changes", lambda changes: links.start(changes, "a", "b"))
    assert_matches_sql(links.read(), "stream_link_both_owners", odd_dir)


def test_late_change_matches_records_in_adjacent_time_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(linking, "SHELF_SPAN", timedelta(days=7))
    links = StreamStreamLinks(spark, f"{tmp_path}/out", within=timedelta(days=7))
    source_dir = f"{tmp_path}/person_changes.parquet"
    for owner, days in (("a", [-8, -7, 7, 8]), ("z", [1]), ("b", [0])):
        rows = [
            (
                day,
                owner,
                "insert",
                "id",
                *"ABCDEF",
                START_TIME + timedelta(day),
                START_TIME,
            )
            for day in days
        ]
        plain.create_table_df(spark, "person_changes", rows).write.parquet(
            source_dir, mode="append"
        )
        links.start(
            stream_table(spark, str(tmp_path), "person_changes"), "a", "b"
        ).awaitTermination()
    assert sorted(row.a_change_id for row in links.read().collect()) == [-7, 7]


def test_matched_rows_are_released_exactly_once(spark, odd_dir, tmp_path, replay):
    releases = MatchReleases(spark, f"{tmp_path}/out")
    replay(
        "link_results",
        lambda links: releases.start(links, read_table(spark, odd_dir, "encoded_c")),
    )
    assert_matches_sql(releases.read(), "stream_recover_matches", odd_dir)


def test_only_latest_upload_per_file_name_is_retained(
    spark, odd_dir, tmp_path, run_with_a_stop
):
    folder = UploadFolder(spark, f"{tmp_path}/uploads")
    encoded_uploads = EncodedUploads(spark, f"{tmp_path}/out", "NCID", CHOSEN)
    upload_id_batches = [[1, 2, 5, 7], [3, 6, 8, 12], [0, 4, 9, 10, 11, 13, 14, 15]]

    def write_batch(batch_no):
        in_batch = F.col("upload_id").isin(upload_id_batches[batch_no])
        folder.receive(
            *[
                read_table(spark, odd_dir, name).filter(in_batch)
                for name in ("uploads", "upload_lines")
            ]
        )

    run_with_a_stop(write_batch, lambda: encoded_uploads.start(folder))
    assert_matches_sql(
        encoded_uploads.read().withColumnRenamed("NCID", "ncid"),
        "stream_encode_uploads",
        odd_dir,
    )
    journal = encoded_uploads.journal().orderBy("upload_id").collect()
    assert [entry.upload_id for entry in journal] == list(range(16))
    outcomes = [journal[upload_id].outcome for upload_id in (0, 1, 8, 12)]
    assert outcomes == ["superseded", "encoded", "missing_columns", "not_csv"]

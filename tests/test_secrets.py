"""Check that every job that publishes digests uses HMAC when given a secret. The secret is a dummy test value."""

import hmac

import pytest

import phonolink
from phonolink.model import ATTRIBUTES, DECOY_ID
from phonolink.operators.linking import link_received, link_records
from phonolink.plans import intake, publish
from phonolink.plans.maintenance import EncodedTable
from phonolink.queries.inputs import read_left_and_right, create_upload_folder
from phonolink.sources.tables import read_table, stream_table
from phonolink.streaming.changes import CurrentRecords, EncodedChangeFeed
from phonolink.streaming.uploads import EncodedUploads
from tests import plain
from tests.plain import collect_multiset

SECRET = "made-up"


def assert_uses_keyed_hash(encoded_df):
    last_name_digests = {row.last_name for row in encoded_df.collect()}
    assert hmac.new(SECRET.encode(), b"S530", "sha256").hexdigest() in last_name_digests
    assert plain.sha("S530") not in last_name_digests


@pytest.mark.parametrize("job", [EncodedChangeFeed, CurrentRecords])
def test_change_streams_use_keyed_hash(spark, odd_dir, tmp_path, job):
    stream = job(spark, str(tmp_path), secret=SECRET)
    stream.start(stream_table(spark, odd_dir, "person_changes")).awaitTermination()
    assert_uses_keyed_hash(stream.read())
    assert SECRET not in repr(stream)


def test_streamed_uploads_and_encode_requests_use_keyed_hash(spark, odd_dir, tmp_path):
    folder = create_upload_folder(spark, odd_dir)
    encoded_uploads = EncodedUploads(
        spark, f"{tmp_path}/stream", "NCID", ["last_name"], SECRET
    )
    encoded_uploads.start(folder).awaitTermination()
    assert_uses_keyed_hash(encoded_uploads.read())
    intake.run_encode_requests(
        read_table(spark, odd_dir, "encode_requests"),
        folder,
        str(tmp_path),
        secret=SECRET,
    )
    assert_uses_keyed_hash(
        phonolink.read_records(spark, intake.request_path(tmp_path, 23)).filter(
            f"NCID <> '{DECOY_ID}'"
        )
    )


def test_stored_tables_and_extracts_use_keyed_hash(spark, odd_dir, tmp_path):
    records = read_table(spark, odd_dir, "persons_a")
    table = EncodedTable(spark, f"{tmp_path}/table", "a", secret=SECRET)
    table.create(records)
    table.merge(read_table(spark, odd_dir, "person_changes"))
    assert_uses_keyed_hash(table.read())
    assert_uses_keyed_hash(
        publish.publish_common_keys(
            records, ["last_name"], 2, f"{tmp_path}/extract", SECRET
        )
    )


def test_linking_keyed_digests_requires_the_secret(spark, odd_dir):
    left, right = read_left_and_right(spark, odd_dir)
    received = phonolink.digest_columns(
        phonolink.phonetic_codes(right, ATTRIBUTES), ATTRIBUTES, SECRET
    )
    assert collect_multiset(
        link_received(left, received, secret=SECRET)
    ) == collect_multiset(link_records(left, right))
    assert link_received(left, received).isEmpty()

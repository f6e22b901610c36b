"""Queries that run the streaming jobs until all available input is processed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from phonolink.model import ID
from phonolink.queries import sql_parts as sql
from phonolink.queries.encoding import CHOSEN
from phonolink.queries.inputs import NOISE, create_upload_folder
from phonolink.queries.sql_parts import ATTRIBUTE_LIST, expand_template
from phonolink.queries.uploads import UPLOAD_ID
from phonolink.runtime import scratch_folder
from phonolink.sources.tables import read_table, stream_table
from phonolink.streaming.changes import CurrentRecords, DailyDecoys, EncodedChangeFeed
from phonolink.streaming.linking import (
    StreamStaticLinks,
    StreamStreamLinks,
    MatchReleases,
)
from phonolink.streaming.uploads import EncodedUploads

_ARRIVALS = f"""{sql.CHANGES_CTE},
    arrivals AS (
        SELECT change_id, owner_code, ncid, changed_at, {expand_template(sql.code("@") + " AS @")} FROM changes WHERE is_record)"""


def stream_encode_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the name and city columns of each file's latest upload as the files arrive."""
    job = EncodedUploads(
        spark, scratch_folder(spark, "encoded-uploads"), UPLOAD_ID, CHOSEN
    )
    job.start(create_upload_folder(spark, data_dir)).awaitTermination()
    return job.read().withColumnRenamed(UPLOAD_ID, ID)


STREAM_ENCODE_UPLOADS_SQL = f"""
    WITH {sql.FILES_CTE},
    chosen AS (
        SELECT file_name, {sql.field("'NCID'")} AS ncid, {expand_template(sql.field("'@'") + " AS @", names=CHOSEN)} FROM records)
    SELECT file_name, ncid, {sql.digests(CHOSEN)} FROM chosen WHERE {sql.is_usable(CHOSEN)}"""


def stream_encode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the owners' change events into a feed for the linker, emitting each exactly once."""
    job = EncodedChangeFeed(spark, scratch_folder(spark, "encoded-feed"))
    job.start(stream_table(spark, data_dir, "person_changes")).awaitTermination()
    return job.read()


STREAM_ENCODE_CHANGES_SQL = f"""
    WITH {sql.CHANGES_CTE}
    SELECT change_id, owner_code, change_kind, ncid,
        {expand_template("IF(is_record, sha256(" + sql.code("@") + "), NULL) AS @")}, changed_at
    FROM changes WHERE is_record OR change_kind = 'delete'"""


def stream_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest encoding of each changed record, handling late and duplicate change events."""
    job = CurrentRecords(spark, scratch_folder(spark, "current-records"))
    job.start(stream_table(spark, data_dir, "person_changes")).awaitTermination()
    return job.read()


STREAM_CURRENT_RECORDS_SQL = f"""
    WITH {sql.CHANGES_CTE}
    SELECT owner_code, ncid, {sql.digests()}, change_id, n_changes
    FROM latest JOIN (SELECT owner_code, ncid, count(*) AS n_changes FROM changes GROUP BY ALL) USING (owner_code, ncid)
    WHERE is_record"""


def stream_daily_decoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each owner's incoming records per day and the decoys needed for that day's release at 10% noise."""
    job = DailyDecoys(spark, scratch_folder(spark, "daily-decoys"), NOISE)
    job.start(stream_table(spark, data_dir, "person_changes")).awaitTermination()
    return job.read()


STREAM_DAILY_DECOYS_SQL = f"""
    SELECT *, n_records * {NOISE} // 100 AS n_decoys FROM (
        SELECT owner_code, make_timestamp(epoch_us(changed_at))::DATE AS change_day, count(*) AS n_changes,
            count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS n_late,
            count(*) FILTER (change_kind <> 'delete' AND {sql.is_usable()}) AS n_records
        FROM (SELECT DISTINCT * FROM person_changes) GROUP BY ALL)"""


def stream_link_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link owner a's new and updated records to owner b's table with a stream-static join."""
    job = StreamStaticLinks(spark, scratch_folder(spark, "arrival-links"))
    changes_df = stream_table(spark, data_dir, "person_changes")
    static_df = read_table(spark, data_dir, "persons_b")
    job.start(changes_df, "a", static_df).awaitTermination()
    return job.read()


STREAM_LINK_ARRIVALS_SQL = f"""
    WITH {sql.PERSONS_CTE}, {_ARRIVALS}
    SELECT change_id, x.ncid AS left_id, b.row_no AS b_row_no, b.ncid AS right_id
    FROM arrivals x JOIN b USING ({ATTRIBUTE_LIST}) WHERE x.owner_code = 'a'"""


def stream_link_both_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records that appear in both owners' change feeds within a week, using a stream-stream join."""
    job = StreamStreamLinks(
        spark, scratch_folder(spark, "feed-links"), within=timedelta(hours=168)
    )
    job.start(
        stream_table(spark, data_dir, "person_changes"), "a", "b"
    ).awaitTermination()
    return job.read()


STREAM_LINK_BOTH_OWNERS_SQL = f"""
    WITH {_ARRIVALS}
    SELECT x.change_id AS a_change_id, y.change_id AS b_change_id, x.ncid AS left_id, y.ncid AS right_id,
        greatest(x.changed_at, y.changed_at) AS linked_at
    FROM arrivals x JOIN arrivals y USING ({ATTRIBUTE_LIST})
    WHERE x.owner_code = 'a' AND y.owner_code = 'b'
        AND abs(epoch_us(x.changed_at) - epoch_us(y.changed_at)) <= 168 * 3600000000"""


def stream_recover_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release owner c's matched rows as link results arrive, emitting each row only once per project."""
    job = MatchReleases(spark, scratch_folder(spark, "releases"))
    links_df = stream_table(spark, data_dir, "link_results")
    published_df = read_table(spark, data_dir, "encoded_c")
    job.start(links_df, published_df).awaitTermination()
    return job.read()


STREAM_RECOVER_MATCHES_SQL = f"""
    WITH {sql.PUBLISHED_CTE}
    SELECT project, c.*
    FROM c JOIN (SELECT DISTINCT {sql.project("project_name")} AS project, ncid FROM link_results) USING (ncid)
    WHERE project IS NOT NULL"""

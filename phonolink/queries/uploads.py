"""Queries over user-uploaded files and their encode requests."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.model import ATTRIBUTES, ID
from phonolink.operators import upload_checks
from phonolink.plans import intake
from phonolink.queries import sql_parts as sql
from phonolink.queries.inputs import SEED, create_upload_folder
from phonolink.queries.sql_parts import expand_template
from phonolink.runtime import scratch_folder
from phonolink.sources.tables import read_table, write_table

# Name of the ID column in uploaded files.
UPLOAD_ID = "NCID"


def _read_upload_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("uploads", "upload_lines")]


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded CSV files as input tables with sanitized names and return each table's size."""
    return intake.ingest_uploads(
        create_upload_folder(spark, data_dir), scratch_folder(spark, "intake")
    )


def catalog_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each current file with its selectable column names."""
    return intake.catalog_uploads(create_upload_folder(spark, data_dir))


CATALOG_UPLOADS_SQL = f"""
    WITH {sql.FILES_CTE}
    SELECT file_name, IF(header[1] = '', header[2:], header) AS column_names, header[1] = '' IS TRUE AS has_row_index
    FROM files"""


def read_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all current person files into one DataFrame, matching columns by name."""
    records = intake.read_upload_records(
        create_upload_folder(spark, data_dir), [UPLOAD_ID, *ATTRIBUTES]
    )
    return records.withColumnRenamed(UPLOAD_ID, ID)


READ_UPLOAD_RECORDS_SQL = f"""
    WITH {sql.FILES_CTE}
    SELECT file_name, {sql.field("'NCID'")} AS ncid, {expand_template(sql.field("'@'") + " AS @")}
    FROM records WHERE list_has_all(header, ['NCID', {expand_template("'@'")}])"""


def quarantine_ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the uploaded lines that a permissive read would silently pad or truncate."""
    ragged_lines = upload_checks.find_ragged_lines(
        *_read_upload_tables(spark, data_dir)
    )
    return write_table(ragged_lines, scratch_folder(spark, "quarantine"))


QUARANTINE_RAGGED_LINES_SQL = f"""
    WITH {sql.FILES_CTE}
    SELECT file_name, line_no, line_text, len(header)::INT AS n_expected, len(fields)::INT AS n_found,
        IF(n_found < n_expected, 'short', 'long') AS problem
    FROM records WHERE n_found <> n_expected"""


def probe_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect the first record of each current file to detect columns that are already encoded."""
    return upload_checks.inspect_first_records(*_read_upload_tables(spark, data_dir))


PROBE_FIRST_RECORDS_SQL = f"""
    WITH {sql.FILES_CTE}
    SELECT file_name, column_no::INT AS column_no, header[column_no] AS column_name,
        nullif(fields[column_no], '') AS cell_text, {sql.is_digest("cell_text")} AS is_digest
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM records WHERE place = 2)
    WHERE column_name <> ''"""


def run_encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the encode requests and return each one's rejection reason or output table size."""
    requests = read_table(spark, data_dir, "encode_requests")
    return intake.run_encode_requests(
        requests,
        create_upload_folder(spark, data_dir),
        scratch_folder(spark, "requests"),
        SEED,
    )


RUN_ENCODE_REQUESTS_SQL = f"""
    WITH {sql.FILES_CTE},
    requests AS (SELECT request_id, noise, matching_field, source_file.* FROM encode_requests),
    checked AS (
        SELECT requests.*, CASE
            WHEN noise IS NULL OR matching_field IS NULL OR file_name IS NULL OR column_names IS NULL
                THEN 'missing_field'
            WHEN (regexp_full_match(noise, '[0-9]+') AND try_cast(noise AS INT) <= 100) IS NOT TRUE THEN 'bad_noise'
            WHEN header IS NULL THEN 'no_file'
            WHEN len([
                name FOR name IN list_append(column_names, matching_field)
                IF coalesce(name, '') = '' OR NOT list_contains(header, name)]) > 0 THEN 'unknown_column'
            WHEN len([name FOR name IN column_names IF name <> matching_field]) = 0 THEN 'no_attributes'
            ELSE 'done' END AS status
        FROM requests LEFT JOIN files USING (file_name)),
    chosen AS (
        SELECT request_id, {sql.field("matching_field")} AS id,
            [{sql.field("name")} FOR name IN column_names IF name <> matching_field] AS cells
        FROM checked JOIN records USING (file_name) WHERE status = 'done'),
    counts AS (
        SELECT request_id, count(*) AS n, count(DISTINCT [{sql.code("cell")} FOR cell IN cells]) AS keys
        FROM chosen WHERE id <> 'Fake Index' AND list_count(cells) = len(cells) GROUP BY ALL)
    SELECT request_id, status, IF(status = 'done', coalesce(n, 0), NULL) AS n_records,
        n_records * try_cast(noise AS INT) // 100 AS n_decoys, IF(status = 'done', coalesce(keys, 0), NULL) AS n_keys
    FROM checked LEFT JOIN counts USING (request_id)"""

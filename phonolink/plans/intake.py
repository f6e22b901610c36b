"""Jobs that catalog uploaded files, ingest them as tables and encode them on request."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.functions.names import folder_name, sanitize_file_name
from phonolink.operators.decoys import resolve_seed
from phonolink.operators.records import union_all
from phonolink.operators.requests import (
    validate_requests,
    encode_csv_line,
    build_request_codes,
    generate_request_decoys,
    with_request_counts,
)
from phonolink.operators.upload_checks import get_latest_uploads
from phonolink.runtime import create_local_table, materialize, run_concurrently
from phonolink.sources.catalog import describe_headers
from phonolink.sources.csv_files import read_csv_parts, replace_tables, write_csv
from phonolink.sources.files import COMPLETE_MARKER, HadoopFiles
from phonolink.sources.tables import read_table_or_empty
from phonolink.sources.uploads import Upload, UploadFolder, build_header_table
from phonolink.sources.workspace import input_path

_RECORD_SIZES = "upload_id bigint, n_null_cells int, n_chars int"

_SERVED = ["request_id", "upload_id"]
_COUNTS = ["n_records", "n_decoys", "n_keys"]
_JOURNAL = ", ".join(f"{name} bigint" for name in _SERVED + _COUNTS)


def catalog_uploads(folder: UploadFolder) -> DataFrame:
    """List the latest upload of each file with its ``column_names`` and ``has_row_index`` flag."""
    return describe_headers(
        folder.headers(get_latest_uploads(folder.notices())).drop("upload_id")
    )


def read_upload_records(folder: UploadFolder, columns: Sequence[str]) -> DataFrame:
    """Read ``file_name`` and ``columns`` from the latest uploads that contain those columns, in any order."""
    return folder.read_columns(
        folder.open(get_latest_uploads(folder.notices())), columns
    )


def ingest_uploads(folder: UploadFolder, workspace: str) -> DataFrame:
    """Ingest the latest CSV upload per sanitized file name as an input table and return per-table statistics.

    Each table has its own schema, so it is written by a separate, shuffle-free job. The jobs run concurrently.
    """
    spark = folder.spark
    uploads = folder.open(
        get_latest_uploads(
            folder.notices().withColumn(
                "file_name", sanitize_file_name(F.col("file_name"))
            )
        )
    )
    record_stats_dfs = run_concurrently(
        spark, lambda upload: _ingest_upload(folder, upload, workspace), uploads
    )
    totals_df = (
        union_all([create_local_table(spark, [], _RECORD_SIZES), *record_stats_dfs])
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("n_records"),
            *[F.sum(name).alias(name) for name in ("n_null_cells", "n_chars")],
        )
    )
    return (
        build_header_table(spark, uploads)
        .join(totals_df, "upload_id", "left")
        .selectExpr(
            "file_name AS stored_name",
            "upload_id",
            "size(header) AS n_columns",
            *totals_df.columns[1:],
        )
        .fillna(0)
    )


def _ingest_upload(folder: UploadFolder, upload: Upload, workspace: str) -> DataFrame:
    """Write one input table and read it back to compute per-record statistics. Duplicate column names are allowed."""
    spark = folder.spark
    path = input_path(workspace, upload.file_name)
    if not upload.header:
        create_local_table(spark, [], "line string").write.csv(path, mode="overwrite")
        HadoopFiles(spark).leave_receipt(path, COMPLETE_MARKER)
        return create_local_table(spark, [], _RECORD_SIZES)
    field_exprs = [
        f"nullif(get(fields, {i}), '') AS field_{i}" for i in range(len(upload.header))
    ]
    records_df = folder.read_fields([upload]).selectExpr(*field_exprs)
    write_csv(records_df.toDF(*upload.header), path)
    columns_sql = ", ".join(records_df.columns)
    return read_csv_parts(spark, path, records_df.columns).selectExpr(
        f"{upload.upload_id}L AS upload_id",
        f"{len(upload.header)} - size(array_compact(array({columns_sql}))) AS n_null_cells",
        f"length(concat_ws('', {columns_sql})) AS n_chars",
    )


def request_path(output: str, request_id: int) -> str:
    """Return the partition directory of a request's encoded table."""
    return f"{output}/encoded/request_id={request_id}"


def run_encode_requests(
    requests_df: DataFrame,
    folder: UploadFolder,
    output: str,
    seed: str | None = None,
    secret: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate all requests, encode the file of each valid one, and return each request's status and output counts.

    Completed requests are recorded in the run's journal. A restart with the same ``run_id`` and arguments skips
    them, unless their file has been re-uploaded. Any other call re-encodes them all.
    """
    spark = folder.spark
    journal_path = f"{output}/journal/run-{folder_name(run_id or uuid.uuid4().hex)}"
    requested_uploads_df = get_latest_uploads(folder.notices()).join(
        requests_df.select("source_file.file_name"), "file_name", "left_semi"
    )
    uploads = folder.open(requested_uploads_df)
    validated_df = materialize(
        validate_requests(requests_df, build_header_table(spark, uploads))
    )
    pending_df = validated_df.filter("refusal IS NULL").join(
        read_table_or_empty(spark, journal_path, _JOURNAL), _SERVED, "left_anti"
    )
    if not pending_df.isEmpty():
        completed_df = _write_encoded_requests(
            pending_df,
            folder.read_fields(uploads),
            f"{output}/encoded",
            resolve_seed(seed),
            secret,
        )
        completed_df.select(_SERVED + _COUNTS).write.parquet(
            journal_path, mode="append"
        )
    responses_df = validated_df.join(
        read_table_or_empty(spark, journal_path, _JOURNAL), _SERVED, "left"
    )
    return responses_df.selectExpr(
        "request_id", "coalesce(refusal, 'done') AS status", *_COUNTS
    )


def _write_encoded_requests(
    accepted: DataFrame, records: DataFrame, root: str, seed: str, secret: str | None
) -> DataFrame:
    """Write one table per accepted request, with records and decoys in random order, and return the counts."""
    codes_df = materialize(build_request_codes(accepted, records))
    request_counts_df = materialize(with_request_counts(accepted, codes_df))
    table_metadata_df = request_counts_df.selectExpr(
        "request_id", "header", "n_records + n_decoys AS n_rows"
    )
    rows_df = codes_df.union(generate_request_decoys(request_counts_df, seed))
    random_sort_key = F.xxhash64(F.lit(seed), "id", "codes")
    replace_tables(
        rows_df,
        table_metadata_df,
        root,
        "request_id",
        encode_csv_line(secret),
        order=random_sort_key,
    )
    return request_counts_df

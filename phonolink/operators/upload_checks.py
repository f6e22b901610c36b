"""Select the latest CSV uploads, find their malformed lines and inspect their first records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonolink.functions.csv_text import has_content, parse_header, split_fields
from phonolink.functions.digests import is_digest
from phonolink.functions.names import has_csv_extension
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import materialize


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the ``upload_id`` and ``file_name`` of the latest upload for each file name ending in ``.csv``."""
    csv_uploads = uploads.filter(has_csv_extension(F.col("file_name")))
    return csv_uploads.groupBy("file_name").agg(F.max("upload_id").alias("upload_id"))


def _get_headers_and_first_records(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``header``, ``header_line_no`` and ``first_record`` (if any) of each file's latest upload.

    Spark applies a ranking window's limit before the shuffle, so no file is shuffled in full to a single task.
    """
    line_rank = F.row_number().over(Window.partitionBy("upload_id").orderBy("line_no"))
    first_lines = (
        lines.filter(has_content("line_text"))
        .withColumn("place", line_rank)
        .filter("place <= 2")
    )
    file_heads = first_lines.groupBy("upload_id").agg(
        F.expr("min(line_no) AS header_line_no"),
        F.expr("max(line_text) FILTER (WHERE place = 1) AS header"),
        F.expr("max(line_text) FILTER (WHERE place = 2) AS first_record"),
    )
    return file_heads.withColumn("header", parse_header("header")).join(
        get_latest_uploads(uploads), "upload_id"
    )


def find_ragged_lines(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the data lines of the latest uploads whose field count differs from the header's.

    The headers are materialized first so that Spark knows their size and can broadcast them, which avoids
    shuffling the lines.
    """
    expected_counts = _get_headers_and_first_records(uploads, lines).select(
        "upload_id", "file_name", "header_line_no", F.size("header").alias("n_expected")
    )
    actual_counts = lines.filter(has_content("line_text")).withColumn(
        "n_found", F.size(split_fields("line_text"))
    )
    return (
        skew_safe_lookup(actual_counts, materialize(expected_counts), ["upload_id"])
        .filter("line_no > header_line_no AND n_found <> n_expected")
        .select("file_name", "line_no", "line_text", "n_expected", "n_found")
        .withColumn("problem", F.expr("IF(n_found < n_expected, 'short', 'long')"))
    )


def inspect_first_records(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each named column's value in the first record of each latest upload, and whether it looks like a digest."""
    return (
        _get_headers_and_first_records(uploads, lines)
        .filter("first_record IS NOT NULL")
        .withColumn("fields", split_fields("first_record"))
        .select(
            "file_name",
            "fields",
            F.posexplode("header").alias("position", "column_name"),
        )
        .filter(F.col("column_name") != "")
        .selectExpr(
            "file_name",
            "position + 1 AS column_no",
            "column_name",
            "nullif(get(fields, position), '') AS cell_text",
        )
        .withColumn("is_digest", is_digest(F.col("cell_text")))
    )

"""Schemas, batch and streaming readers, and writers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.model import ATTRIBUTES, ID, ROW_NO
from phonolink.runtime import create_local_table, run_concurrently
from phonolink.sources.files import HadoopFiles, literal_path

_RECORD_SCHEMA = ", ".join(f"{name} string" for name in (ID, *ATTRIBUTES))

SCHEMAS = {
    "persons_a": f"{ROW_NO} bigint, {_RECORD_SCHEMA}",
    "persons_b": f"{ROW_NO} bigint, {_RECORD_SCHEMA}",
    "encoded_c": f"{ROW_NO} bigint, {_RECORD_SCHEMA}",
    "link_results": f"project_name string, {ID} string, partner_code string, partner_ncid string, linked_at timestamp",
    "person_changes": (
        f"change_id bigint, owner_code string, change_kind string, {_RECORD_SCHEMA}, "
        "changed_at timestamp, received_at timestamp"
    ),
    "pair_reviews": "review_id bigint, a_row_no bigint, b_row_no bigint, is_match boolean",
    "uploads": "upload_id bigint, file_name string, uploaded_at timestamp",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "encode_requests": (
        "request_id bigint, noise string, matching_field string, "
        "source_file struct<file_name: string, column_names: array<string>>, requested_at timestamp"
    ),
    "recover_requests": "request_id bigint, project_name string, requested_at timestamp",
}

# Caps the micro-batch size, which also limits the rows that one hot key sends to a stateful task per batch.
MAX_BYTES_PER_TRIGGER = 8 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a file stream, including files added later."""
    # The file stream source rejects a single-file path but accepts a glob that matches only that file.
    pattern = f"{literal_path(data_dir)}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
        .parquet(pattern)
    )


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if not HadoopFiles(spark).exists(path):
        return create_local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(literal_path(path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite several tables under ``folder`` concurrently and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))

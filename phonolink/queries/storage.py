"""CSV round trips through a workspace, which must preserve all values except that empty strings become null."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.model import ATTRIBUTES, ID, ROW_INDEX, ROW_NO
from phonolink.operators.encoding import encode_records
from phonolink.operators.recovery import recover_matches
from phonolink.queries import sql_parts as sql
from phonolink.queries.inputs import (
    PROJECT,
    read_as_export,
    exported_owner,
    read_project_links,
    create_publisher_workspace,
)
from phonolink.queries.sql_parts import ATTRIBUTE_LIST, expand_template
from phonolink.runtime import run_concurrently, scratch_folder
from phonolink.sources import catalog as catalogs
from phonolink.sources import csv_files, workspace
from phonolink.sources.tables import read_table

_LINK_COLUMNS = [ID, "partner_code", "partner_ncid"]
_EXPORTS = ["persons_a", "persons_b", "encoded_c"]

_AS_READ = "nullif(@, '') AS @"
_RECORD_AS_READ = (
    f"row_no::VARCHAR AS row_no, {expand_template(_AS_READ, names=[ID, *ATTRIBUTES])}"
)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read owner a's CSV export with every column as a string."""
    owner = exported_owner(spark, data_dir, "a")
    return csv_files.read_records(
        spark, owner.source, owner.multiline
    ).withColumnRenamed(ROW_INDEX, ROW_NO)


READ_RECORDS_SQL = f"SELECT {_RECORD_AS_READ} FROM persons_a"


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest owner b's CSV files into a named input table and read it back."""
    owner = exported_owner(spark, data_dir, "b")
    workspace.ingest(spark, owner.source, owner.workspace, "landed", owner.multiline)
    return workspace.read_input(spark, owner.workspace, "landed").withColumnRenamed(
        ROW_INDEX, ROW_NO
    )


INGEST_SQL = f"SELECT {_RECORD_AS_READ} FROM persons_b"


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three owners' exports to a workspace and list each table with its selectable columns."""
    root = scratch_folder(spark, "exports")
    run_concurrently(
        spark,
        lambda name: workspace.write_input(
            read_as_export(spark, data_dir, name), root, name
        ),
        _EXPORTS,
    )
    return catalogs.catalog(spark, workspace.inputs_root(root))


CATALOG_SQL = expand_template(
    """SELECT '@' AS name, list(column_name ORDER BY column_index) AS "columns"
    FROM duckdb_columns() WHERE table_name = '@' AND column_name <> 'row_no'""",
    " UNION ALL ",
    _EXPORTS,
)


def read_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read owner c's published table from its workspace."""
    return workspace.read_encoded(
        spark, create_publisher_workspace(spark, data_dir)
    ).withColumnRenamed(ROW_INDEX, ROW_NO)


READ_ENCODED_SQL = f"SELECT {_RECORD_AS_READ} FROM encoded_c"


def write_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write owner b's encoded records to its workspace and read them back."""
    root = scratch_folder(spark, "owner-b")
    workspace.write_encoded(
        encode_records(read_table(spark, data_dir, "persons_b"), ID, ATTRIBUTES), root
    )
    return workspace.read_encoded(spark, root)


WRITE_ENCODED_SQL = (
    f"SELECT ncid, {sql.digests()} FROM persons_b WHERE {sql.is_usable()}"
)


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One project's linkage result, from its folder."""
    root = scratch_folder(spark, "owner-c")
    workspace.write_links(
        read_project_links(spark, data_dir).select(_LINK_COLUMNS), root, PROJECT
    )
    return workspace.read_links(spark, root, PROJECT)


READ_LINKS_SQL = f"WITH {sql.PROJECT_LINKS_CTE} SELECT {expand_template(_AS_READ, names=_LINK_COLUMNS)} FROM links"


def compact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clerical reviews as a single sorted CSV file with one header, for a partner, and read it back."""
    path = f"{scratch_folder(spark, 'verdicts')}/verdicts.csv"
    csv_files.compact_csv(
        read_table(spark, data_dir, "pair_reviews"), path, order_by=["review_id"]
    )
    return csv_files.read_records(spark, path)


COMPACT_CSV_SQL = "SELECT COLUMNS(*)::VARCHAR FROM pair_reviews"


def write_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one project's matches to its directory without the ID column and read them back."""
    root = scratch_folder(spark, "owner-c")
    published_df = read_table(spark, data_dir, "encoded_c").drop(ROW_NO)
    matches_df = recover_matches(
        published_df, read_project_links(spark, data_dir), ID, keep_id=False
    )
    workspace.write_matches(matches_df, root, PROJECT)
    return workspace.read_matches(spark, root, PROJECT)


WRITE_MATCHES_SQL = f"WITH {sql.PUBLISHED_CTE}, {sql.PROJECT_LINKS_CTE} SELECT {ATTRIBUTE_LIST} FROM c SEMI JOIN links USING (ncid)"

"""Shared inputs and settings for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.model import ROW_INDEX, ROW_NO
from phonolink.operators.recovery import filter_project_links
from phonolink.plans.exchange import Owner
from phonolink.runtime import scratch_folder
from phonolink.sources.tables import read_table
from phonolink.sources.uploads import UploadFolder
from phonolink.sources.workspace import input_path, write_encoded, write_input

PROJECT = "Demo"
NOISE = 10

# Public example values that keep the queries reproducible. A production release must use its own seed and secret.
SEED = "example-seed"
SECRET = "example-only"


def read_owner_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the plaintext records of owners ``a`` and ``b``, keyed by owner code."""
    return {
        owner_code: read_table(spark, data_dir, f"persons_{owner_code}")
        for owner_code in "ab"
    }


def read_left_and_right(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the plaintext records of the left and right owners, in that order."""
    return list(read_owner_tables(spark, data_dir).values())


def read_project_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external linker's results for ``PROJECT``."""
    return filter_project_links(read_table(spark, data_dir, "link_results"), PROJECT)


def read_as_export(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table in its owner's CSV export layout, with the row number as the unnamed first column."""
    return read_table(spark, data_dir, table_name).withColumnRenamed(ROW_NO, ROW_INDEX)


def exported_owner(
    spark: SparkSession, data_dir: str, owner_code: str, compress: bool = False
) -> Owner:
    """Export an owner's records as CSV to a new workspace and return the corresponding ``Owner``."""
    workspace = scratch_folder(spark, f"owner-{owner_code}")
    write_input(
        read_as_export(spark, data_dir, f"persons_{owner_code}"),
        workspace,
        "persons",
        compress,
    )
    return Owner(
        input_path(workspace, "persons"),
        workspace,
        seed=f"{SEED}-{owner_code}",
        multiline=True,
    )


def create_publisher_workspace(spark: SparkSession, data_dir: str) -> str:
    """Create a workspace containing owner ``c``'s published table and return its path."""
    workspace = scratch_folder(spark, "owner-c")
    write_encoded(read_as_export(spark, data_dir, "encoded_c"), workspace)
    return workspace


def create_upload_folder(spark: SparkSession, data_dir: str) -> UploadFolder:
    """Create an upload folder and write the uploads to it as files."""
    folder = UploadFolder(spark, scratch_folder(spark, "uploads"))
    folder.receive(
        read_table(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "upload_lines"),
    )
    return folder

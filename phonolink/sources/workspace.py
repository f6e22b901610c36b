"""Read and write a data owner's workspace: the directory of its inputs, published data and project results.

::

    input/<name>/             raw tables
    encoded/                  the published table, as part files
    exchange.csv              the same rows in a single file
    links/project=<name>/     linkage results per project
    pending/project=<name>/   pairs awaiting clerical review per project
    matched/project=<name>/   matched rows per project

A table is replaced only after the new version is fully written, and is read only if it is marked complete. Files
from a partner may also be copied manually into ``encoded`` or a subdirectory of ``links``. Writers gzip their part
files when ``compress`` is set, and readers accept both compressed and uncompressed files.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from phonolink.functions.names import check_project, folder_name
from phonolink.sources.csv_files import (
    merge_part_files,
    read_deliveries,
    read_records,
    write_csv,
)
from phonolink.sources.files import COMPLETE_MARKER, HadoopFiles


def inputs_root(workspace: str) -> str:
    """Return the root directory of the input tables."""
    return f"{workspace}/input"


def input_path(workspace: str, name: str) -> str:
    """Return the directory of a named input table. Raises ``ValueError`` if the name is not path-safe."""
    if not re.fullmatch(r"[A-Za-z0-9-][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"table name {name!r} must be letters, digits, '_', '.' and '-', not led by '_' or '.'"
        )
    return f"{inputs_root(workspace)}/{name if len(name) <= 255 else folder_name(name)}"


def encoded_path(workspace: str) -> str:
    """Return the directory of the published table."""
    return f"{workspace}/encoded"


def exchange_path(workspace: str) -> str:
    """Return the path of the single-file export of the published table."""
    return f"{workspace}/exchange.csv"


def links_root(workspace: str) -> str:
    """The folder that holds all projects' linkage results."""
    return f"{workspace}/links"


def pending_root(workspace: str) -> str:
    """Return the root directory of all projects' pairs awaiting clerical review."""
    return f"{workspace}/pending"


def matches_root(workspace: str) -> str:
    """Return the root directory of all projects' matched rows."""
    return f"{workspace}/matched"


def project_path(root: str, project: str) -> str:
    """Return a project's directory under ``root``. Project names are case-insensitive."""
    return f"{root}/project={folder_name(check_project(project))}"


def ingest(
    spark: SparkSession, source: str, workspace: str, name: str, multiline: bool = False
) -> None:
    """Ingest a CSV file, or all CSV files in a directory, as one input table. Other extensions are skipped.

    All files must have the same header; the job fails rather than load values into the wrong columns.
    """
    if HadoopFiles(spark).lies_in(source, input_path(workspace, name)):
        raise ValueError(
            f"cannot ingest {source} as {name!r}: it would be replaced before it is read"
        )
    write_input(read_deliveries(spark, source, multiline), workspace, name)


def read_workspace_table(
    spark: SparkSession, path: str, description: str, multiline: bool = False
) -> DataFrame:
    """Read a workspace table. A partially written table is treated as missing.

    Part files written by this library are small and may contain embedded newlines. External files are split across
    tasks unless ``multiline`` indicates that they contain embedded newlines too.
    """
    fs = HadoopFiles(spark)
    is_complete = fs.has_receipt(path, COMPLETE_MARKER) or fs.exists(f"{path}/_SUCCESS")
    if not is_complete and all(
        entry.name.startswith("part-") for entry in fs.listing(path)
    ):
        raise FileNotFoundError(f"found no complete {description} at {path}")
    return read_records(spark, path, multiline)


def write_input(
    df: DataFrame, workspace: str, name: str, compress: bool = False
) -> None:
    """Overwrite a named input table."""
    write_csv(df, input_path(workspace, name), compress=compress)


def read_input(spark: SparkSession, workspace: str, name: str) -> DataFrame:
    """Read a named input table."""
    return read_workspace_table(spark, input_path(workspace, name), "input table")


def write_encoded(
    df: DataFrame, workspace: str, exchange_file: bool = False, compress: bool = False
) -> None:
    """Overwrite the published table. With ``exchange_file``, also export its rows, in order, to a single file.

    An existing exchange file is always regenerated so that no stale release remains next to the new one.
    It is built by concatenating the part files, which are then left uncompressed regardless of ``compress``.
    """
    spark = df.sparkSession
    exchange_file = exchange_file or HadoopFiles(spark).exists(exchange_path(workspace))
    write_csv(df, encoded_path(workspace), compress=compress and not exchange_file)
    if exchange_file:
        merge_part_files(
            spark, encoded_path(workspace), df.columns, exchange_path(workspace)
        )


def read_encoded(
    spark: SparkSession, workspace: str, multiline: bool = False
) -> DataFrame:
    """Read the published table."""
    return read_workspace_table(
        spark, encoded_path(workspace), "published table", multiline
    )


def read_published(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read an owner's published data from its workspace, or from a delivered CSV file or directory."""
    if HadoopFiles(spark).is_folder(encoded_path(path)):
        return read_encoded(spark, path, multiline)
    return read_records(spark, path, multiline)


def write_links(
    df: DataFrame, workspace: str, project: str, compress: bool = False
) -> None:
    """Replace one project's linkage result."""
    write_csv(df, project_path(links_root(workspace), project), compress=compress)


def read_links(
    spark: SparkSession, workspace: str, project: str, multiline: bool = False
) -> DataFrame:
    """Read one project's linkage result."""
    return read_workspace_table(
        spark, project_path(links_root(workspace), project), "linkage result", multiline
    )


def write_matches(
    df: DataFrame,
    workspace: str,
    project: str,
    file_name: str | None = None,
    compress: bool = False,
) -> None:
    """Overwrite a project's matched rows, even if ``df`` is empty, as part files or a single file ``file_name``."""
    write_csv(df, project_path(matches_root(workspace), project), file_name, compress)


def read_matches(spark: SparkSession, workspace: str, project: str) -> DataFrame:
    """Read a project's matched rows."""
    return read_workspace_table(
        spark, project_path(matches_root(workspace), project), "matches"
    )

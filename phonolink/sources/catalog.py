"""List the CSV datasets in a folder and their selectable columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.functions.csv_text import has_content, parse_header
from phonolink.functions.names import is_csv_name
from phonolink.runtime import create_local_table
from phonolink.sources.files import FileEntry, HadoopFiles, literal_path


def with_headers(listing: DataFrame, files: Sequence[FileEntry]) -> DataFrame:
    """Add the raw ``header_line`` and parsed ``header`` of ``files`` to ``listing``, joining on ``uri_path``.

    A single scan finds each file's first non-blank line by offset. Rows with no matching file, or whose file has
    no such line, get no column names.
    """
    first_lines = create_local_table(
        listing.sparkSession, [], "uri_path string, header_line string"
    )
    if files:
        lines = listing.sparkSession.read.text(
            [literal_path(file.path) for file in files]
        ).filter(has_content("value"))
        position_expr = "struct(_metadata.file_block_start AS start, monotonically_increasing_id() AS serial) AS place"
        first_lines = (
            lines.selectExpr("_metadata.file_path", "value", position_expr)
            .groupBy("file_path")
            .agg(F.expr("min_by(value, place) AS header_line"))
            .selectExpr("parse_url(file_path, 'PATH') AS uri_path", "header_line")
        )
    joined_df = listing.join(first_lines, "uri_path", "left").drop("uri_path")
    return joined_df.withColumn("header", parse_header("header_line"))


def describe_headers(headers: DataFrame) -> DataFrame:
    """Replace ``header`` with ``column_names`` and ``has_row_index``. Only an unnamed first column is excluded."""
    has_row_index = F.get("header", 0).eqNullSafe("")
    names = F.when(has_row_index, F.slice("header", 2, F.size("header"))).otherwise(
        F.col("header")
    )
    return headers.withColumns(
        {"column_names": names, "has_row_index": has_row_index}
    ).drop("header", "header_line")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``name`` and ``columns`` of each dataset in ``folder``.

    A dataset is a ``.csv`` file or a subfolder of CSV part files. Only one part file per subfolder is read.
    """
    fs = HadoopFiles(spark)
    fs.require(folder, "folder")
    header_files = {}
    for entry in fs.entries(folder):
        for part in fs.listing(entry.path) if entry.is_folder else [entry]:
            if is_csv_name(part.name) and not part.is_folder:
                header_files[entry.name] = part
                if part.size:
                    break
    rows = [(name, part.uri_path) for name, part in header_files.items()]
    listing = create_local_table(spark, rows, "name string, uri_path string")
    datasets = describe_headers(with_headers(listing, list(header_files.values())))
    return datasets.select("name", F.col("column_names").alias("columns"))

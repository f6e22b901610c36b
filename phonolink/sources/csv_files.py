"""Read and write CSV files with a header and string-only columns, preserving cell values exactly."""

from collections.abc import Callable, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from phonolink.functions.cells import cell
from phonolink.functions.csv_text import as_field
from phonolink.functions.names import CSV_GLOB, is_csv_name
from phonolink.model import ROW_INDEX
from phonolink.operators.ordering import sort_evenly
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import (
    MIN_ROWS_PER_TASK,
    create_local_table,
    run_concurrently,
    get_shuffle_partitions,
)
from phonolink.sources.files import COMPLETE_MARKER, HadoopFiles, literal_path

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Set every special character to one that no line contains, so preformatted lines are written unchanged.
_RAW_LINE_OPTIONS = (
    _CSV_OPTIONS
    | {"header": False}
    | dict.fromkeys(["sep", "quote", "escape", "comment"], "\r")
)

# Multiline CSV files are not splittable, so keep part files small: about 40 MB of digests.
CELLS_PER_PART = 700_000

# Marks a folder in which every record is a single line, so its files can be split across tasks.
_SPLITTABLE_MARKER = "splittable"

# Higher compression levels are much slower and save little space on digests.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_GZIP_PART_GLOB = "part-*.csv.gz"

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_WRITE_OPTIONS = {
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def build_string_schema(columns: Sequence[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


def _csv_reader(spark: SparkSession, **options: object) -> DataFrameReader:
    return spark.read.format("csv").options(**_CSV_OPTIONS, **options)


def to_header_names(columns: Sequence[str]) -> list[str]:
    """Convert column names to CSV header names, leaving a leading row index column unnamed."""
    return [
        "" if (index, name) == (0, ROW_INDEX) else name
        for index, name in enumerate(columns)
    ]


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer. Single-column output is quoted so that empty cells do not become blank lines."""
    names = to_header_names(df.columns)
    writer = (
        df.toDF(*names)
        .write.format("csv")
        .option("maxRecordsPerFile", max(CELLS_PER_PART // len(names), 1))
    )
    return writer.options(**_CSV_OPTIONS, **_WRITE_OPTIONS, quoteAll=len(names) == 1)


def has_line_breaks(df: DataFrame) -> bool:
    """Return True if any cell contains a line break, in which case the CSV must be read with ``multiline``."""
    text = F.concat_ws("", *map(cell, df.columns))
    return not df.filter(text.contains("\n") | text.contains("\r")).isEmpty()


def read_records(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file, or a folder of part files that each have a header. An unnamed first column is ``_c0``.

    Mismatched headers fail the read instead of misaligning columns. ``multiline`` allows line breaks in cells but
    makes files non-splittable. The small part files from ``write_csv`` are always read in multiline mode; its
    single-file output is read that way only if it contains line breaks.
    """
    fs = HadoopFiles(spark)
    fs.require(path, "CSV file or folder")
    is_folder = fs.is_folder(path)
    if is_folder and not fs.has_receipt(path, COMPLETE_MARKER):
        return _read_with_header_validation(spark, path, multiline)
    records = _csv_reader(spark).load(literal_path(path))
    use_multiline = (
        not fs.has_receipt(path, _SPLITTABLE_MARKER) if is_folder else multiline
    )
    return read_csv_parts(spark, path, records.columns) if use_multiline else records


def read_deliveries(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Like ``read_records``, but read only ``.csv`` files and gzipped CSV part files."""
    names = (entry.name for entry in HadoopFiles(spark).listing(path) if entry.size)
    if not any(
        is_csv_name(name) or fnmatchcase(name, _GZIP_PART_GLOB) for name in names
    ):
        raise FileNotFoundError(f"there is no .csv file with content at {path}")
    return _read_with_header_validation(
        spark, path, multiline, pathGlobFilter=f"{{{CSV_GLOB},{_GZIP_PART_GLOB}}}"
    )


def _read_with_header_validation(
    spark: SparkSession, path: str, multiline: bool, **options: object
) -> DataFrame:
    columns = _csv_reader(spark, **options).load(literal_path(path)).columns
    reader = _csv_reader(spark, **options, multiLine=multiline, enforceSchema=False)
    return (
        reader.schema(build_string_schema(to_header_names(columns)))
        .load(literal_path(path))
        .toDF(*columns)
    )


def read_csv_parts(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a folder written by ``write_csv``, assigning column names by position."""
    return (
        _csv_reader(spark, multiLine=True)
        .schema(build_string_schema(columns))
        .load(literal_path(path))
    )


def write_csv(
    df: DataFrame, path: str, file_name: str | None = None, compress: bool = False
) -> None:
    """Overwrite a folder with CSV part files, or a single file named ``file_name``, and mark it complete.

    Every file has a header, even if ``df`` is empty. ``df`` may read from the folder being overwritten. With
    ``compress``, the part files are written as ``.csv.gz``.
    """
    if file_name is None:
        writer = _csv_writer(df).options(**(_GZIP_OPTIONS if compress else {}))
        _overwrite_folder(df.sparkSession, path, writer.mode("append").save)
    elif compress:
        raise ValueError(
            "only parts can be compressed: tasks could not share a single compressed file"
        )
    else:
        _overwrite_with_single_file(df, path, file_name)


def _overwrite_with_single_file(df: DataFrame, path: str, file_name: str) -> None:
    spark = df.sparkSession
    fs = HadoopFiles(df.sparkSession)
    with fs.staging_beside(path) as staging:
        parts_dir = f"{staging}/parts"
        _csv_writer(df).save(parts_dir)
        is_splittable = not has_line_breaks(
            read_csv_parts(spark, parts_dir, df.columns)
        )
        _overwrite_folder(
            spark,
            path,
            lambda folder: merge_part_files(
                spark, parts_dir, df.columns, f"{folder}/{file_name}"
            ),
        )
    if is_splittable:
        fs.leave_receipt(path, _SPLITTABLE_MARKER)


def invalidate_table(spark: SparkSession, path: str) -> None:
    """Overwrite a table with an empty one that has no completion marker, so that readers reject it."""
    writer = create_local_table(spark, [], "line string").write.option(
        _SUCCESS_MARKER_KEY, False
    )
    writer.csv(path, mode="overwrite")


def _overwrite_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Stage all new files before replacing an existing table. An interrupted move loses no staged files."""
    fs = HadoopFiles(spark)
    if fs.exists(path):
        staging = fs.new_folder_beside(path)
        try:
            write_fn(staging)
        except BaseException:
            fs.remove_now(staging)
            raise
        invalidate_table(spark, path)
        for placeholder in fs.entries(path):
            fs.remove_now(placeholder.path)
        fs.move_into(fs.entries(staging), path)
        fs.remove_now(staging)
    else:
        write_fn(path)
    fs.leave_receipt(path, COMPLETE_MARKER)


def overwrite_partitions(
    df: DataFrame, root: str, column: str, expected_values: Sequence[str] = ()
) -> None:
    """Overwrite the ``<column>=<value>`` partitions present in ``df`` in one job, leaving the others unchanged.

    Dynamic partition overwrite keeps stale rows in partitions with no new data, so any of ``expected_values``
    that the job did not write gets a header-only file. All expected partitions are marked complete.
    """
    fs = HadoopFiles(df.sparkSession)
    folders = [f"{root}/{column}={value}" for value in expected_values]
    for folder in folders:
        fs.leave_receipt(folder, "outdated")
    _csv_writer(df).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(column).save(root)
    stale_folders = [folder for folder in folders if fs.has_receipt(folder, "outdated")]
    empty_df = create_local_table(df.sparkSession, [], df.drop(column).schema.toDDL())
    run_concurrently(
        df.sparkSession,
        lambda folder: _csv_writer(empty_df).mode("overwrite").save(folder),
        stale_folders,
    )
    for folder in folders:
        fs.leave_receipt(folder, COMPLETE_MARKER)


def replace_tables(
    rows: DataFrame,
    tables: DataFrame,
    root: str,
    column: str,
    line: Column,
    order: Column,
) -> None:
    """Overwrite several tables in one job, each in a ``<column>=<value>`` partition with its own header.

    ``tables`` has the columns ``column``, ``header`` and ``n_rows``. ``line`` formats a row of ``rows`` as CSV;
    neither it nor a header may contain a line break. A table's part file count is proportional to its size. Each
    part is written by a separate task, with the header first and the rows sorted by ``order``.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    tables = tables.withColumn(
        "_parts", F.expr(f"least(n_rows div {MIN_ROWS_PER_TASK} + 1, {n_partitions})")
    )
    headers = tables.select(
        column,
        F.expr("explode(sequence(0, _parts - 1)) AS _part"),
        F.concat_ws(",", F.transform("header", as_field)).alias("_header"),
    )
    salted_df = rows.withColumn("_salt", F.xxhash64(F.spark_partition_id(), order))
    records = skew_safe_lookup(salted_df, tables.select(column, "_parts"), [column])
    lines = (
        records.select(*rows.columns, F.expr("pmod(_salt, _parts) AS _part"))
        .unionByName(headers, allowMissingColumns=True)
        .repartitionById(
            n_partitions, F.expr(f"int(pmod(hash({column}) + _part, {n_partitions}))")
        )
        .sortWithinPartitions(column, F.isnull("_header"), order)
        .select(column, F.coalesce("_header", line).alias("line"))
    )
    writer = lines.write.format("csv").options(
        **_RAW_LINE_OPTIONS, partitionOverwriteMode="dynamic"
    )
    writer.mode("overwrite").partitionBy(column).save(root)


def compact_csv(
    df: DataFrame, path: str, order_by: Sequence[str] | None = None
) -> None:
    """Write ``df`` as a single CSV file with one header, sorted by ``order_by`` or else in its existing order.

    Rows are sorted and formatted in parallel, then the part files are concatenated. An existing file
    remains readable until the new one is complete.
    """
    if order_by:
        df = sort_evenly(df, [cell(name) for name in order_by])
    with HadoopFiles(df.sparkSession).staging_beside(path) as staging:
        _csv_writer(df).save(f"{staging}/parts")
        merge_part_files(df.sparkSession, f"{staging}/parts", df.columns, path)


def merge_part_files(
    spark: SparkSession, folder: str, columns: Sequence[str], path: str
) -> None:
    """Merge the part files written by ``write_csv`` into a single file with one header, preserving row order.

    Records never pass through the driver. On a mounted file system, tasks copy each part to its output offset. On
    one that supports concat, they rewrite the parts without headers. Object stores allow only one writer per file,
    so a single task writes the output. The part files must be uncompressed.
    """
    fs = HadoopFiles(spark)
    parts = fs.entries(folder)
    with fs.staging_beside(path) as staging:
        merged_path = f"{staging}/whole"
        if fs.can_relink(path):
            _csv_writer(
                create_local_table(spark, [], build_string_schema(columns).toDDL())
            ).save(f"{staging}/header")
            records = _read_numbered_records(
                spark, folder, columns
            ).sortWithinPartitions("_part", "_serial")
            writer = _csv_writer(records.drop("_serial")).options(
                header=False, quoteAll=len(columns) == 1
            )
            writer.partitionBy("_part").save(f"{staging}/records")
            subdirs = [
                "header",
                *(f"records/_part={index}" for index in range(len(parts))),
            ]
            fs.relink(
                [
                    file
                    for subdir in subdirs
                    for file in fs.entries(f"{staging}/{subdir}")
                ],
                merged_path,
            )
        elif fs.is_mounted(path):
            fs.copy_together(
                parts, merged_path, repeated_bytes=fs.first_line_size(parts[0])
            )
        else:
            records = (
                _read_numbered_records(spark, folder, columns)
                .repartition(1)
                .sortWithinPartitions("_part", "_serial")
            )
            _csv_writer(records.drop("_part", "_serial")).option(
                "maxRecordsPerFile", 0
            ).save(f"{staging}/records")
            merged_path = fs.entries(f"{staging}/records")[0].path
        fs.publish(merged_path, path)


def _read_numbered_records(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read part files, adding the file index ``_part`` and a ``_serial`` that increases within each file."""
    part_indexes = [
        (part.name, index)
        for index, part in enumerate(HadoopFiles(spark).entries(folder))
    ]
    records = read_csv_parts(spark, folder, columns)
    numbered_df = records.selectExpr(
        "*", "_metadata.file_name AS _file", "monotonically_increasing_id() AS _serial"
    )
    return numbered_df.join(
        create_local_table(spark, part_indexes, "_file string, _part int"), "_file"
    ).drop("_file")

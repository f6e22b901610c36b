"""Landing folder for user-uploaded files.

::

    files/upload_id=<n>/   a file's text in consecutive chunks; the first chunk contains the header
    notices/               notifications with the upload_id and file_name of each completed upload

Chunking allows a large file to be written and read in parallel. The user-supplied file name is stored
only in the notification and is never used in a path.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.functions.cells import quoted
from phonolink.functions.csv_text import has_content, split_fields
from phonolink.runtime import create_local_table
from phonolink.sources.catalog import with_headers
from phonolink.sources.files import FileEntry, HadoopFiles, literal_path

NOTIFICATION_SCHEMA = "upload_id bigint, file_name string"

_LINE_SCHEMA = "value string, upload_id bigint"


@dataclass(frozen=True)
class Upload:
    """An uploaded file. ``n_header_copies`` is the number of data rows identical to ``header_line``."""

    upload_id: int
    file_name: str
    header_line: str | None
    header: Sequence[str]
    n_header_copies: int
    chunks: Sequence[FileEntry]

    def has_columns(self, columns: Sequence[str]) -> bool:
        """Return True if the header contains all of ``columns``, matched exactly."""
        return set(columns) <= set(self.header)


def build_header_table(spark: SparkSession, uploads: Sequence[Upload]) -> DataFrame:
    """Build a DataFrame with the ``upload_id``, ``file_name`` and ``header`` of each upload."""
    rows = [(upload.upload_id, upload.file_name, upload.header) for upload in uploads]
    return create_local_table(
        spark, rows, f"{NOTIFICATION_SCHEMA}, header array<string>"
    )


@dataclass(frozen=True)
class UploadFolder:
    """Uploaded files under ``root``, each parsed as CSV using its own header."""

    spark: SparkSession
    root: str

    def path_of(self, upload_id: int) -> str:
        """Return an upload's folder. Write the file there under any name, whole or chunked, then call ``announce``."""
        return f"{self.root}/files/upload_id={upload_id}"

    def announce(self, uploads: DataFrame) -> None:
        """Append a notification with the ``upload_id`` and ``file_name`` of each stored file."""
        uploads.select("upload_id", "file_name").write.parquet(
            f"{self.root}/notices", mode="append"
        )

    def receive(self, uploads: DataFrame, lines: DataFrame) -> None:
        """Store files supplied as numbered lines, then write their notifications. Blank lines are dropped."""
        (
            lines.filter(has_content("line_text"))
            .orderBy("upload_id", "line_no")
            .select("upload_id", "line_text")
            .write.partitionBy("upload_id")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .text(f"{self.root}/files")
        )
        self.announce(uploads)

    def notices(self) -> DataFrame:
        """Read the notifications for all completed uploads."""
        return self.spark.read.schema(NOTIFICATION_SCHEMA).parquet(
            literal_path(f"{self.root}/notices")
        )

    def arrivals(self) -> DataFrame:
        """Read the notifications as a stream. A file appears only once its upload is complete."""
        return self.spark.readStream.schema(NOTIFICATION_SCHEMA).parquet(
            literal_path(f"{self.root}/notices")
        )

    def _listed(
        self, notifications: DataFrame
    ) -> tuple[DataFrame, dict[int, list[FileEntry]]]:
        """Return the headers and chunks of the given uploads. Collects one row per file to the driver."""
        fs = HadoopFiles(self.spark)
        file_names = dict(notifications.select("upload_id", "file_name").collect())
        chunks = {
            upload_id: fs.entries(self.path_of(upload_id)) for upload_id in file_names
        }
        rows = [
            (upload_id, file_names[upload_id], parts[0].uri_path if parts else None)
            for upload_id, parts in chunks.items()
        ]
        listing = create_local_table(
            self.spark, rows, f"{NOTIFICATION_SCHEMA}, uri_path string"
        )
        return (
            with_headers(listing, [parts[0] for parts in chunks.values() if parts]),
            chunks,
        )

    def headers(self, notifications: DataFrame) -> DataFrame:
        """Return the ``upload_id``, ``file_name`` and ``header`` of each upload, reading only its first chunk."""
        headers, _ = self._listed(notifications)
        return headers

    def open(self, notifications: DataFrame) -> list[Upload]:
        """Return an ``Upload`` with the metadata needed to read each file in ``notifications``."""
        headers, chunks = self._listed(notifications)
        header_rows = headers.select(
            "upload_id", "file_name", "header_line", "header"
        ).collect()
        uploads = [Upload(*row, 0, chunks[row.upload_id]) for row in header_rows]
        counts = dict(
            self._lines(uploads)
            .filter("value = header_line")
            .groupBy("upload_id")
            .count()
            .collect()
        )
        return [
            replace(upload, n_header_copies=counts.get(upload.upload_id, 1) - 1)
            for upload in uploads
        ]

    def _lines(self, uploads: Sequence[Upload]) -> DataFrame:
        """Read each non-blank line as ``value``, along with its file's ``upload_id`` and ``header_line``."""
        paths = [
            literal_path(chunk.path) for upload in uploads for chunk in upload.chunks
        ]
        reader = self.spark.read.schema(_LINE_SCHEMA).option(
            "basePath", f"{self.root}/files"
        )
        lines = (
            reader.text(paths)
            if paths
            else create_local_table(self.spark, [], _LINE_SCHEMA)
        )
        rows = [(upload.upload_id, upload.header_line) for upload in uploads]
        header_lines = create_local_table(
            self.spark, rows, "upload_id bigint, header_line string"
        )
        return lines.filter(has_content("value")).join(header_lines, "upload_id")

    def read_fields(self, uploads: Sequence[Upload]) -> DataFrame:
        """Read the ``upload_id`` and ``fields`` array of every record in ``uploads`` in one splittable scan.

        A task cannot distinguish the header from an identical data row, so all matching lines are filtered out and
        the data rows among them are added back.
        """
        lines = (
            self._lines(uploads)
            .filter("value <> header_line")
            .select("upload_id", "value")
        )
        if rows := [
            (upload.header_line, upload.upload_id, upload.n_header_copies)
            for upload in uploads
            if upload.n_header_copies
        ]:
            header_copies = create_local_table(
                self.spark, rows, f"{_LINE_SCHEMA}, n int"
            )
            lines = lines.union(
                header_copies.select(
                    "upload_id", F.explode(F.array_repeat("value", "n"))
                )
            )
        # The explode blocks predicate pushdown on the fields, so each line is split only once.
        return lines.select(
            "upload_id", F.explode(F.array(split_fields("value"))).alias("fields")
        )

    def read_columns(
        self, uploads: Sequence[Upload], columns: Sequence[str]
    ) -> DataFrame:
        """Read ``file_name`` and ``columns`` from uploads that have them all. Duplicate names use the first match."""
        matching_uploads = [upload for upload in uploads if upload.has_columns(columns)]
        rows = [
            (
                upload.upload_id,
                upload.file_name,
                list(map(upload.header.index, columns)),
            )
            for upload in matching_uploads
        ]
        column_positions = create_local_table(
            self.spark, rows, f"{NOTIFICATION_SCHEMA}, places array<int>"
        )
        exprs = [
            f"nullif(get(fields, places[{index}]), '') AS {quoted(name)}"
            for index, name in enumerate(columns)
        ]
        return (
            self.read_fields(matching_uploads)
            .join(column_positions, "upload_id")
            .selectExpr("file_name", *exprs)
        )

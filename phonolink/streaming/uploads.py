"""A streaming job that encodes uploaded files as they arrive."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phonolink.functions.cells import is_usable
from phonolink.functions.names import folder_name, safe_folder_name, has_csv_extension
from phonolink.operators.encoding import digest_columns, phonetic_codes
from phonolink.operators.upload_checks import get_latest_uploads
from phonolink.runtime import create_local_table
from phonolink.sources.csv_files import (
    read_csv_parts,
    overwrite_partitions,
    build_string_schema,
)
from phonolink.sources.files import HadoopFiles
from phonolink.sources.uploads import NOTIFICATION_SCHEMA, UploadFolder
from phonolink.streaming.sinks import BatchTable, start


@dataclass(frozen=True)
class EncodedUploads:
    """One encoded table per file name, always reflecting the latest upload with that name."""

    spark: SparkSession
    folder: str
    id_col: str
    columns: Sequence[str]
    secret: str | None = field(default=None, repr=False)

    @property
    def _journal(self) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.folder}/journal",
            f"{NOTIFICATION_SCHEMA}, outcome string",
        )

    def start(
        self, uploads: UploadFolder, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start watching the upload directory. Files that cannot be encoded are logged in the journal and skipped."""
        required_cols = [self.id_col, *self.columns]

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            all_uploads_df = self._journal.read().drop("outcome").union(batch)
            latest_uploads = uploads.open(
                get_latest_uploads(all_uploads_df).join(batch, "upload_id", "left_semi")
            )
            valid_uploads = [
                upload for upload in latest_uploads if upload.has_columns(required_cols)
            ]
            records_df = uploads.read_columns(valid_uploads, required_cols).filter(
                is_usable(self.columns, self.id_col)
            )
            encoded_df = digest_columns(
                phonetic_codes(records_df, self.columns), self.columns, self.secret
            )
            output_df = encoded_df.withColumn(
                "table", safe_folder_name(F.col("file_name"))
            )
            partitions_to_overwrite = [
                folder_name(upload.file_name) for upload in latest_uploads
            ]
            overwrite_partitions(
                output_df, f"{self.folder}/tables", "table", partitions_to_overwrite
            )

            outcome = (
                F.when(
                    F.col("upload_id").isin(
                        [upload.upload_id for upload in valid_uploads]
                    ),
                    "encoded",
                )
                .when(
                    F.col("upload_id").isin(
                        [upload.upload_id for upload in latest_uploads]
                    ),
                    "missing_columns",
                )
                .when(has_csv_extension(F.col("file_name")), "superseded")
                .otherwise("not_csv")
            )
            self._journal.write(batch.withColumn("outcome", outcome), batch_id)

        return start(
            uploads.arrivals().writeStream.foreachBatch(process_batch),
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the rows of all encoded tables, with their ``file_name``."""
        path = f"{self.folder}/tables"
        columns = ["file_name", self.id_col, *self.columns]
        if not HadoopFiles(self.spark).exists(path):
            return create_local_table(
                self.spark, [], build_string_schema(columns).toDDL()
            )
        return read_csv_parts(self.spark, path, [*columns, "table"]).drop("table")

    def journal(self) -> DataFrame:
        """Return each upload's outcome on arrival: ``encoded``, ``missing_columns``, ``superseded`` or ``not_csv``."""
        return self._journal.read()

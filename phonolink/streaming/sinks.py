"""Helpers for starting streaming queries, and an append-only table for micro-batch output."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from phonolink.runtime import (
    SESSION_SETTINGS,
    STATE_STORE_PROVIDER_KEY,
    create_local_table,
    session_setting,
)
from phonolink.sources.files import COMPLETE_MARKER, HadoopFiles, literal_path
from phonolink.sources.upserts import UpsertTable


def start(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval`` or, if unset, processes the available data and stops.

    State is stored off-heap unless the session configures its own state store provider.
    """
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    spark = writer._spark
    with session_setting(
        spark,
        STATE_STORE_PROVIDER_KEY,
        spark.conf.get(
            STATE_STORE_PROVIDER_KEY, SESSION_SETTINGS[STATE_STORE_PROVIDER_KEY]
        ),
    ):
        return triggered_writer.option("checkpointLocation", checkpoint_path).start()


def create_upsert_writer(updates_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Create a writer that upserts the updated rows of a streaming aggregation into ``table`` after each batch."""
    return updates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.upsert(batch)
    )


@contextmanager
def persisted(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch within the context so that multiple actions do not reload its state."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def overwrite_batch_partitions(
    df: DataFrame, root: str, partition_col: str, batch_col: str
) -> None:
    """Write a batch to a partitioned Parquet table. A retried batch overwrites only its own partitions."""
    df.write.partitionBy(partition_col, batch_col).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(root, mode="overwrite")


@dataclass(frozen=True)
class BatchTable:
    """A table with one Parquet directory per micro-batch. A retried batch overwrites its own directory."""

    spark: SparkSession
    path: str
    schema: str

    def _read(self, batch_paths: list[str]) -> DataFrame:
        if not batch_paths:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(literal_path, batch_paths)
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return a DataFrame backed by the written files."""
        batch_path = f"{self.path}/batch-{batch_id}"
        df.write.parquet(batch_path, mode="overwrite")
        HadoopFiles(self.spark).leave_receipt(batch_path, COMPLETE_MARKER)
        return self._read([batch_path])

    def read(self) -> DataFrame:
        """Return the rows of all complete batches. Only the last batch can be incomplete."""
        fs = HadoopFiles(self.spark)
        batch_paths = [entry.path for entry in fs.entries(self.path)]
        if batch_paths and not fs.has_receipt(batch_paths[-1], COMPLETE_MARKER):
            batch_paths.pop()
        return self._read(batch_paths)

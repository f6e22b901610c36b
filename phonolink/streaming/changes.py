"""Streaming jobs over the owners' change feed, whose events may be late, duplicated or out of order."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phonolink.functions.cells import has_real_id, is_present
from phonolink.model import ATTRIBUTES, ID
from phonolink.operators.changes import (
    CHANGE_ORDER,
    RECORD_KEY,
    has_encodable_record,
    is_delete,
    encode_changes,
)
from phonolink.operators.decoys import validate_noise, decoy_count
from phonolink.operators.encoding import expand_signature_to_digests, with_signature
from phonolink.sources.csv_files import build_string_schema
from phonolink.sources.upserts import UpsertTable
from phonolink.streaming.sinks import BatchTable, persisted, start, create_upsert_writer

LATE_AFTER_HOURS = 24
_MICROS_PER_HOUR = 3_600_000_000


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop redelivered changes. Redeliveries repeat ``received_at``; keying on it lets a watermark evict state."""
    return changes.dropDuplicates(["change_id", "received_at"]).drop("received_at")


@dataclass(frozen=True)
class EncodedChangeFeed:
    """The deduplicated change feed for the linker, with plaintext values replaced by digests."""

    spark: SparkSession
    folder: str
    attributes: Sequence[str] = ATTRIBUTES
    secret: str | None = field(default=None, repr=False)

    def _table(self, name: str) -> BatchTable:
        string_ddl = build_string_schema(
            ["owner_code", "change_kind", ID, *self.attributes]
        ).toDDL()
        return BatchTable(
            self.spark,
            f"{self.folder}/{name}",
            f"change_id bigint, {string_ddl}, changed_at timestamp",
        )

    def start(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that appends new changes to the feed and quarantines those that cannot be encoded."""
        is_valid = has_real_id() & (is_delete() | is_present(*self.attributes))

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with persisted(batch):
                signature_df = with_signature(batch.filter(is_valid), self.attributes)
                masked_df = signature_df.withColumn(
                    "signature", F.when(~is_delete(), F.col("signature"))
                )
                self._table("encoded").write(
                    expand_signature_to_digests(
                        masked_df, self.attributes, self.secret
                    ),
                    batch_id,
                )
                self._table("quarantine").write(batch.filter(~is_valid), batch_id)

        writer = deduplicate_changes(changes).writeStream.foreachBatch(process_batch)
        return start(writer, f"{self.folder}/checkpoint", trigger_interval)

    def read(self) -> DataFrame:
        """Return the encoded changes. Deletes have null attributes."""
        return self._table("encoded").read()

    def rejected(self) -> DataFrame:
        """Return the quarantined changes in plaintext so that their owner can fix them."""
        return self._table("quarantine").read()


@dataclass(frozen=True)
class CurrentRecords:
    """The latest encoded state of every record in the change feed."""

    spark: SparkSession
    folder: str
    attributes: Sequence[str] = ATTRIBUTES
    secret: str | None = field(default=None, repr=False)

    @property
    def _table(self) -> UpsertTable:
        schema = f"{build_string_schema([*RECORD_KEY, *self.attributes]).toDDL()}, change_id bigint, n_changes bigint"
        return UpsertTable(
            self.spark, f"{self.folder}/records", schema, RECORD_KEY, ["n_changes"]
        )

    def start(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the latest state of the records affected by each micro-batch."""
        latest_df = (
            deduplicate_changes(
                encode_changes(changes, self.attributes, keep=["received_at"])
            )
            .groupBy(*RECORD_KEY)
            .agg(
                F.max(F.struct(*CHANGE_ORDER, "signature")).alias("latest"),
                F.count("*").alias("n_changes"),
            )
            .select(*RECORD_KEY, "latest.signature", "latest.change_id", "n_changes")
        )
        writer = create_upsert_writer(
            expand_signature_to_digests(latest_df, self.attributes, self.secret),
            self._table,
        )
        return start(writer, f"{self.folder}/checkpoint", trigger_interval)

    def read(self) -> DataFrame:
        """Return the records whose latest change is complete and not a delete, with their change counts."""
        return self._table.read().dropna()


@dataclass(frozen=True)
class DailyDecoys:
    """Change counts per owner and UTC day, with the number of decoys required for that day's release."""

    spark: SparkSession
    folder: str
    noise: int
    attributes: Sequence[str] = ATTRIBUTES

    @property
    def _table(self) -> UpsertTable:
        schema = "owner_code string, change_day date, n_changes long, n_late long, n_records long, n_decoys long"
        return UpsertTable(
            self.spark,
            f"{self.folder}/days",
            schema,
            ["owner_code", "change_day"],
            ["n_changes"],
        )

    def start(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the updated counts for the days affected by each micro-batch."""
        validate_noise(self.noise)
        changed_micros = F.unix_micros("changed_at")
        micros_per_day = F.lit(24 * _MICROS_PER_HOUR)
        utc_day = F.call_function(
            "div",
            changed_micros - F.pmod(changed_micros, micros_per_day),
            micros_per_day,
        ).cast("int")
        events_df = changes.select(
            "change_id",
            "received_at",
            "owner_code",
            F.date_from_unix_date(utc_day).alias("change_day"),
            (
                F.unix_micros("received_at") - changed_micros
                > LATE_AFTER_HOURS * _MICROS_PER_HOUR
            ).alias("is_late"),
            has_encodable_record(self.attributes).alias("is_record"),
        )
        daily_counts_df = (
            deduplicate_changes(events_df)
            .groupBy("owner_code", "change_day")
            .agg(
                F.count("*").alias("n_changes"),
                F.count_if("is_late").alias("n_late"),
                F.count_if("is_record").alias("n_records"),
            )
            .withColumn("n_decoys", decoy_count(F.col("n_records"), F.lit(self.noise)))
        )
        return start(
            create_upsert_writer(daily_counts_df, self._table),
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the counts for every day with at least one change."""
        return self._table.read()

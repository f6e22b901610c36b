"""Streaming record linkage and recovery of matched rows.

The state store deduplicates incoming rows. Joins run per micro-batch so that hot keys can be
salted, which stateful streaming joins do not allow.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phonolink.functions.cells import is_usable
from phonolink.functions.names import safe_folder_name
from phonolink.model import ATTRIBUTES, ID, ROW_NO
from phonolink.operators.changes import has_encodable_record
from phonolink.operators.encoding import sign_usable, with_signature
from phonolink.operators.linking import join_small_to_large, join_incremental
from phonolink.operators.recovery import select_project_ids
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import create_local_table, materialize, scratch_scope
from phonolink.sources.csv_files import build_string_schema
from phonolink.sources.files import HadoopFiles, literal_path
from phonolink.sources.tables import read_table_or_empty
from phonolink.streaming.changes import deduplicate_changes
from phonolink.streaming.sinks import (
    BatchTable,
    persisted,
    overwrite_batch_partitions,
    start,
)

_ARRIVAL = f"change_id bigint, owner_code string, {ID} string, signature string, changed_at timestamp"

SHELF_SPAN = timedelta(days=28)
_MICROSECOND = timedelta(microseconds=1)


def _get_signed_changes(
    changes: DataFrame, owner_codes: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the given owners' deduplicated inserts and updates with their signatures."""
    encodable_df = changes.filter(
        F.col("owner_code").isin(*owner_codes) & has_encodable_record(attributes)
    )
    signature_df = with_signature(encodable_df, attributes)
    return deduplicate_changes(
        signature_df.select(
            "change_id", "owner_code", ID, "signature", "changed_at", "received_at"
        )
    )


@dataclass(frozen=True)
class StreamStaticLinks:
    """A stream-static join that links one owner's change feed to another owner's static table."""

    spark: SparkSession
    folder: str
    attributes: Sequence[str] = ATTRIBUTES

    @property
    def _links(self) -> BatchTable:
        schema = "change_id bigint, left_id string, b_row_no bigint, right_id string"
        return BatchTable(self.spark, f"{self.folder}/links", schema)

    def start(
        self,
        changes: DataFrame,
        owner_code: str,
        static_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that appends exact links for ``owner_code``'s changes. Encodes ``static_df`` once, up front."""
        arrivals_table = BatchTable(self.spark, f"{self.folder}/arrivals", _ARRIVAL)
        lookup_df = materialize(sign_usable(static_df, self.attributes))

        @scratch_scope()
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            pairs_df = join_small_to_large(
                arrivals_table.write(batch, batch_id), lookup_df, ["signature"]
            )
            select_exprs = [
                "a_change_id AS change_id",
                f"a_{ID} AS left_id",
                "b_row_no",
                f"b_{ID} AS right_id",
            ]
            self._links.write(pairs_df.selectExpr(*select_exprs), batch_id)

        writer = _get_signed_changes(
            changes, [owner_code], self.attributes
        ).writeStream.foreachBatch(process_batch)
        return start(writer, f"{self.folder}/checkpoint", trigger_interval)

    def read(self) -> DataFrame:
        """Return all links found so far."""
        return self._links.read()


@dataclass(frozen=True)
class StreamStreamLinks:
    """A stream-stream join that links two owners' changes with equal signatures, at most ``within`` apart in time."""

    spark: SparkSession
    folder: str
    within: timedelta
    attributes: Sequence[str] = ATTRIBUTES

    @property
    def _links(self) -> BatchTable:
        schema = "a_change_id bigint, b_change_id bigint, left_id string, right_id string, linked_at timestamp"
        return BatchTable(self.spark, f"{self.folder}/links", schema)

    def _shelve(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch partitioned by event-time bucket (``shelf``) and read back those and the adjacent buckets.

        Partition pruning keeps the cost of a batch independent of how long the stream has been running.
        """
        root = f"{self.folder}/arrivals"
        bucket_micros = max(self.within, SHELF_SPAN) // _MICROSECOND
        bucketed_df = batch.selectExpr(
            "*",
            f"unix_micros(changed_at) div {bucket_micros} AS shelf",
            f"{batch_id} AS batch_id",
        )
        with persisted(bucketed_df):
            buckets = [
                bucket for (bucket,) in bucketed_df.select("shelf").distinct().collect()
            ]
            overwrite_batch_partitions(bucketed_df, root, "shelf", "batch_id")
        schema = f"{_ARRIVAL}, shelf bigint, batch_id bigint"
        candidate_paths = {
            f"{root}/shelf={bucket + offset}"
            for bucket in buckets
            for offset in (-1, 0, 1)
        }
        existing_paths = [
            literal_path(path)
            for path in filter(HadoopFiles(self.spark).exists, candidate_paths)
        ]
        if not existing_paths:
            return create_local_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*existing_paths)
        )

    def start(
        self,
        changes: DataFrame,
        left_code: str,
        right_code: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that appends links between each batch's changes and those of the same or an earlier batch."""
        max_gap_micros = self.within // _MICROSECOND

        @scratch_scope()
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            nearby_df = self._shelve(batch, batch_id)
            candidates_df = new_df = nearby_df.filter(f"batch_id = {batch_id}")
            if batch_id:
                history_df = nearby_df.filter(f"batch_id < {batch_id}")
                candidates_df = new_df.union(
                    skew_safe_lookup(
                        history_df,
                        new_df.select("signature").distinct(),
                        ["signature"],
                        "left_semi",
                    )
                )
            join_sides = [
                candidates_df.filter(F.col("owner_code") == code)
                for code in (left_code, right_code)
            ]
            self._links.write(
                _find_new_links(*join_sides, max_gap_micros, batch_id), batch_id
            )

        writer = _get_signed_changes(
            changes, [left_code, right_code], self.attributes
        ).writeStream.foreachBatch(process_batch)
        return start(writer, f"{self.folder}/checkpoint", trigger_interval)

    def read(self) -> DataFrame:
        """Return all links found so far."""
        return self._links.read()


def _find_new_links(
    left: DataFrame, right: DataFrame, max_gap_micros: int, batch_id: int
) -> DataFrame:
    """Return the matching pairs at most ``max_gap_micros`` apart with at least one change from this batch.

    The range join bins event time into periods of that length, so each change is compared against only three bins.
    """
    period_expr = f"unix_micros(changed_at) div {max_gap_micros + 1}"
    left = left.selectExpr("*", f"{period_expr} AS period")
    right = right.selectExpr(
        "*", f"explode(sequence({period_expr} - 1, {period_expr} + 1)) AS period"
    )
    return (
        join_incremental(
            left, right, ["signature", "period"], is_new=F.col("batch_id") == batch_id
        )
        .filter(
            f"abs(unix_micros(a_changed_at) - unix_micros(b_changed_at)) <= {max_gap_micros}"
        )
        .selectExpr(
            "a_change_id",
            "b_change_id",
            f"a_{ID} AS left_id",
            f"b_{ID} AS right_id",
            "greatest(a_changed_at, b_changed_at) AS linked_at",
        )
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first batch that contains it. Requires the update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates of a hot row before the shuffle. In a streaming
    query, ``current_timestamp`` is the batch timestamp, which stays the same if the batch is retried.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(stream_df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_first")
    )
    return flagged_df.filter("is_first").drop("is_first")


@dataclass(frozen=True)
class MatchReleases:
    """An owner's published rows, released exactly once per project as that project's links arrive."""

    spark: SparkSession
    folder: str
    attributes: Sequence[str] = ATTRIBUTES

    def start(
        self,
        link_results: DataFrame,
        published_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that writes the rows of newly linked IDs to ``matches/folder=<project>/batch=<n>``."""
        usable_df = published_df.filter(is_usable(self.attributes))
        linked_ids_table = BatchTable(
            self.spark, f"{self.folder}/linked", f"project string, {ID} string"
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            matches_df = skew_safe_lookup(
                usable_df, linked_ids_table.write(batch, batch_id), [ID]
            )
            output_df = matches_df.withColumns(
                {"folder": safe_folder_name(F.col("project")), "batch": F.lit(batch_id)}
            )
            overwrite_batch_partitions(
                output_df, f"{self.folder}/matches", "folder", "batch"
            )

        writer = _deduplicate_stream(
            select_project_ids(link_results)
        ).writeStream.outputMode("update")
        return start(
            writer.foreachBatch(process_batch),
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return all rows released so far, with their ``project``."""
        schema = f"project string, {ROW_NO} bigint, {build_string_schema([ID, *self.attributes]).toDDL()}"
        matches_df = read_table_or_empty(
            self.spark,
            f"{self.folder}/matches",
            f"{schema}, folder string, batch bigint",
        )
        return matches_df.drop("folder", "batch")

"""Tables that are updated incrementally as owners' records change."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.model import ATTRIBUTES, ID
from phonolink.operators.changes import CHANGE_ORDER, get_latest_changes
from phonolink.operators.encoding import encode_records, expand_signature_to_digests
from phonolink.operators.screening import split_by_bloom_filter
from phonolink.operators.skew import skew_safe_lookup
from phonolink.sources.csv_files import build_string_schema
from phonolink.sources.files import COMPLETE_MARKER, HadoopFiles, literal_path
from phonolink.sources.upserts import UpsertTable


@dataclass(frozen=True)
class EncodedTable:
    """A merge-on-read table of one owner's encoded records: a base export plus the latest change per ID.

    The export is never rewritten, so the cost of a batch depends only on its size. Deletes are kept as
    tombstones, so that an older, late-arriving change cannot restore a deleted record.
    """

    spark: SparkSession
    path: str
    owner_code: str
    attributes: Sequence[str] = ATTRIBUTES
    secret: str | None = field(default=None, repr=False)

    @property
    def _record_schema(self) -> str:
        return build_string_schema([ID, *self.attributes]).toDDL()

    @property
    def _export(self) -> str:
        return f"{self.path}/export"

    @property
    def _changes(self) -> UpsertTable:
        schema = f"{self._record_schema}, changed_at timestamp, change_id bigint"
        return UpsertTable(
            self.spark, f"{self.path}/changes", schema, [ID], CHANGE_ORDER
        )

    def create(self, records_df: DataFrame) -> None:
        """Encode and write the owner's base export, without decoys. Fails if a complete export already exists."""
        fs = HadoopFiles(self.spark)
        if fs.has_receipt(self._export, COMPLETE_MARKER):
            raise FileExistsError(f"there is an encoded table at {self.path} already")
        encode_records(records_df, ID, self.attributes, self.secret).write.parquet(
            self._export, mode="overwrite"
        )
        fs.leave_receipt(self._export, COMPLETE_MARKER)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert this owner's changes from a batch. Batches may arrive out of order or be replayed."""
        latest_df = get_latest_changes(
            changes_df.filter(F.col("owner_code") == self.owner_code), self.attributes
        )
        self._changes.upsert(
            expand_signature_to_digests(
                latest_df.drop("owner_code"), self.attributes, self.secret
            )
        )

    def read(self) -> DataFrame:
        """Return the current records with their latest ``change_id``, which is null if unchanged since the export."""
        if not HadoopFiles(self.spark).has_receipt(self._export, COMPLETE_MARKER):
            raise FileNotFoundError(
                f"there is no complete encoded table at {self.path}"
            )
        changes_df = self._changes.read()
        export_df = self.spark.read.schema(self._record_schema).parquet(
            literal_path(self._export)
        )
        # Digest rows are wide and few of them change, so use a Bloom filter to shuffle only possibly changed rows.
        bloom_split = split_by_bloom_filter(export_df, changes_df.select(ID), [ID])
        unchanged_df = bloom_split.absent.union(
            skew_safe_lookup(
                bloom_split.possible, changes_df.select(ID), [ID], "left_anti"
            )
        )
        return unchanged_df.unionByName(
            changes_df.drop("changed_at").dropna(), allowMissingColumns=True
        )


@dataclass(frozen=True)
class LinkTable:
    """The ID links between two owners, updated incrementally from deltas."""

    spark: SparkSession
    path: str

    @property
    def _links(self) -> UpsertTable:
        schema = "left_id string, right_id string, is_linked boolean"
        return UpsertTable(self.spark, self.path, schema, ["left_id", "right_id"])

    def add(self, links_df: DataFrame) -> None:
        """Upsert distinct ``left_id, right_id`` links, such as those from the initial full linkage."""
        self._links.upsert(
            links_df.selectExpr("left_id", "right_id", "true AS is_linked")
        )

    def apply(self, delta_df: DataFrame) -> None:
        """Add or remove links according to the ``link_change`` column."""
        self._links.upsert(
            delta_df.selectExpr(
                "left_id", "right_id", "link_change = 'added' AS is_linked"
            )
        )

    def read(self) -> DataFrame:
        """Return the current links."""
        return self._links.read().filter("is_linked").drop("is_linked")

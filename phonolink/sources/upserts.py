"""A keyed Parquet table that supports batch upserts without a full rewrite per batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.operators.records import latest_per_key
from phonolink.runtime import create_local_table
from phonolink.sources.files import COMPLETE_MARKER, HadoopFiles, literal_path

# Number of commits between full snapshots, which bounds how many directories a read has to merge.
SNAPSHOT_EVERY = 16


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table stored as numbered commit directories. Supports one writer at a time.

    Reads return the latest row per key, ordered by ``newest_by`` with ties going to the latest commit.
    Commits are atomic: an interrupted write leaves either the old or the new version, and replaying the
    last batch is idempotent. Commits before the latest complete snapshot are no longer read.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    newest_by: Sequence[str] = ()

    def _folder(self, number: int) -> str:
        return f"{self.path}/commit-{number}"

    def _commit_count(self) -> int:
        fs = HadoopFiles(self.spark)
        commits = fs.entries(self.path)
        if not commits:
            return 0
        last_commit = int(commits[-1].name.removeprefix("commit-"))
        return (
            last_commit + 1
            if fs.has_receipt(self._folder(last_commit), COMPLETE_MARKER)
            else last_commit
        )

    def _since_snapshot(self, commit_count: int) -> DataFrame:
        snapshot_commit = (commit_count - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        commit_paths = [
            literal_path(self._folder(number))
            for number in range(snapshot_commit, commit_count)
        ]
        return self.spark.read.schema(f"{self.schema}, _commit int").parquet(
            *commit_paths
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, [*self.newest_by, "_commit"])

    def upsert(self, rows: DataFrame) -> None:
        """Commit a batch of rows. The batch must contain at most one row per key."""
        number = self._commit_count()
        commit_df = rows.withColumn("_commit", F.lit(number))
        if number and number % SNAPSHOT_EVERY == 0:
            commit_df = self._newest(
                self._since_snapshot(number).unionByName(commit_df)
            )
        commit_df.write.parquet(self._folder(number), mode="overwrite")
        HadoopFiles(self.spark).leave_receipt(self._folder(number), COMPLETE_MARKER)

    def read(self) -> DataFrame:
        """Return the current version of the table. Later commits do not affect the returned DataFrame."""
        commit_count = self._commit_count()
        if commit_count == 0:
            return create_local_table(self.spark, [], self.schema)
        rows = self._since_snapshot(commit_count)
        is_snapshot_only = (commit_count - 1) % SNAPSHOT_EVERY == 0
        return (rows if is_snapshot_only else self._newest(rows)).drop("_commit")

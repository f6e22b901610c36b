"""Person IDs that remain stable as changes from two owners add, remove, merge and split persons."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.model import ATTRIBUTES, ID
from phonolink.operators.clustering import resolve_persons_by_signature
from phonolink.operators.screening import split_by_bloom_filter
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import materialize, release_materialized, scratch_scope
from phonolink.sources.files import COMPLETE_MARKER, HadoopFiles
from phonolink.sources.tables import read_table_or_empty, write_tables

_RECORD_KEY_COLUMNS = ["owner_code", ID]


@dataclass(frozen=True)
class PersonIndex:
    """A mapping from record ID to person ID, with one directory per run. Concurrent writers are not supported.

    Updates are atomic: a run becomes visible only once complete, so an interruption leaves the old or the new index.
    """

    spark: SparkSession
    path: str

    def last_run(self) -> int:
        """Return the 1-based number of the latest completed run, or 0 if there is none."""
        fs = HadoopFiles(self.spark)
        completed_runs = (
            entry.name
            for entry in reversed(fs.entries(self.path))
            if fs.has_receipt(entry.path, COMPLETE_MARKER)
        )
        return int(next(completed_runs, "run-0").removeprefix("run-"))

    def _read(self, table: str, schema: str, run: int | None) -> DataFrame:
        return read_table_or_empty(
            self.spark, f"{self.path}/run-{run or self.last_run()}/{table}", schema
        )

    def read(self, run: int | None = None) -> DataFrame:
        """Return ``owner_code, ncid, person_id`` as of the given run, defaulting to the latest."""
        return self._read(
            "index", f"owner_code string, {ID} string, person_id string", run
        )

    def retired(self, run: int | None = None) -> DataFrame:
        """Return each ``person_id`` retired in a run, with the ``successor_id`` it was merged into, if any."""
        return self._read("retired", "person_id string, successor_id string", run)

    def update(self, signatures_df: DataFrame, width: int = len(ATTRIBUTES)) -> None:
        """Index the current usable rows of owners ``a`` and ``b``, given as ``owner_code, ncid, signature``.

        A person is a connected component of tolerant links. Each previous person ID is a candidate for the component
        containing its smallest remaining record; the oldest candidate is chosen, with ties broken by smallest ID.
        A component with no candidate gets a new ID from the run number and its smallest record, e.g. ``1:a:007``.
        Rerunning with the same rows leaves all IDs unchanged.
        """
        run = self.last_run() + 1
        previous_index_df = self.read()
        with scratch_scope() as retain:
            persons_df = retain(resolve_persons_by_signature(signatures_df, width))
        remaining_record_key = F.when(
            F.isnotnull("person"), F.struct(*_RECORD_KEY_COLUMNS)
        )
        # Person IDs share a common prefix, so grouping by a hash first avoids most full-ID comparisons in the sort.
        candidates_df = materialize(
            previous_index_df.join(persons_df, _RECORD_KEY_COLUMNS, "left")
            .groupBy(F.hash("person_id"), "person_id")
            .agg(F.min_by("person", remaining_record_key).alias("person"))
            .select("person_id", "person")
        )
        oldest_first_key = F.struct(
            F.substring_index("person_id", ":", 1).cast("int"), "person_id"
        )
        agg_exprs = F.min_by("person_id", oldest_first_key).alias(
            "successor_id"
        ), F.expr("count(*) > 1 AS is_merged")
        successors_df = materialize(
            candidates_df.dropna().groupBy("person").agg(*agg_exprs)
        )

        person_id = F.coalesce(
            "successor_id", F.concat_ws(":", F.lit(run), "person")
        ).alias("person_id")
        index_df = skew_safe_lookup(
            persons_df, successors_df, ["person"], "left"
        ).select(*_RECORD_KEY_COLUMNS, person_id)
        merged_df = successors_df.filter("is_merged")
        merged_candidates_df = skew_safe_lookup(
            split_by_bloom_filter(candidates_df, merged_df, ["person"]).possible,
            merged_df,
            ["person"],
        )
        superseded_df = merged_candidates_df.filter("person_id <> successor_id").select(
            "person_id", "successor_id"
        )
        retired_df = superseded_df.union(candidates_df.filter("person IS NULL"))
        write_tables(f"{self.path}/run-{run}", index=index_df, retired=retired_df)
        HadoopFiles(self.spark).leave_receipt(f"{self.path}/run-{run}", COMPLETE_MARKER)
        release_materialized(persons_df, candidates_df, successors_df)

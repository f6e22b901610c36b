"""Resolve competing links into a one-to-one assignment without enumerating candidate pairs."""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonolink.model import ATTRIBUTES, ROW_NO
from phonolink.operators import kernels
from phonolink.operators.graphs import find_connected_components
from phonolink.operators.linking import union_signed_rows
from phonolink.operators.ordering import with_rank
from phonolink.operators.records import union_all
from phonolink.operators.skew import (
    ROWS_PER_TASK,
    apply_to_small_groups,
    skew_safe_lookup,
)
from phonolink.operators.tolerant import explode_blocking_keys
from phonolink.runtime import create_local_table, materialize, release_materialized

_PAIR = "a_row_no long, b_row_no long"
_RECORD = ["owner_code", ROW_NO]
_RUN = ["owner_code", "run"]
_SEATS = "owner_code string, run long, meeting long"


def assign_one_to_one(
    left: DataFrame,
    right: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the greedy one-to-one matching of usable records that differ in at most one attribute.

    This is equivalent to sorting all candidate pairs by descending agreement, then by left and right row number,
    and accepting a pair if both records are still unmatched. Among exact matches, the n-th record of one owner
    is paired with the n-th of the other; only the remaining records are considered for near matches.
    """
    n_attributes = len(attributes)
    ranked = with_rank(
        materialize(union_signed_rows(left, right, attributes)),
        ["signature", "owner_code"],
        [ROW_NO],
        "rank",
    )
    aligned = materialize(
        ranked.groupBy("signature", "rank").agg(*_min_per_owner(ROW_NO))
    )
    is_pair = F.col("a_row_no").isNotNull() & F.col("b_row_no").isNotNull()
    unmatched = aligned.where(~is_pair).selectExpr(
        "IF(a_row_no IS NULL, 'b', 'a') AS owner_code",
        f"coalesce(a_row_no, b_row_no) AS {ROW_NO}",
        "signature",
    )
    exact_matches = aligned.where(is_pair).select(
        "a_row_no", "b_row_no", F.lit(n_attributes).alias("n_agree")
    )
    near_matches = union_all(
        _assign_near_matches(
            explode_blocking_keys(unmatched, n_attributes).drop("left_out"),
            rows_per_task,
        )
    )
    return exact_matches.union(
        near_matches.withColumn("n_agree", F.lit(n_attributes - 1))
    )


def _min_per_owner(name: str) -> list[Column]:
    return [
        F.expr(f"min(IF(owner_code = '{owner}', {name}, NULL)) AS {owner}_{name}")
        for owner in "ab"
    ]


def _assign_near_matches(members: DataFrame, rows_per_task: int) -> Iterator[DataFrame]:
    """Yield the greedy matches among unmatched records that share a block.

    Connected components are independent, so each is matched in a single task once it is small enough. Larger
    ones are reduced iteratively with joins that preserve the result, which breaks up sparse components and
    large groups of duplicates. Components too dense to reduce fall back to ``_match_by_runs``.
    """
    n_previous = math.inf
    while True:
        members = _materialize_shared_blocks(members)
        n_members = members.count()
        components = materialize(_with_component(members))
        release_materialized(members)
        matched, oversized = apply_to_small_groups(
            components, "component", kernels.match_greedily, _PAIR, rows_per_task
        )
        yield matched
        if oversized is None:
            return
        if n_previous - n_members < max(rows_per_task, n_members // 4):
            yield from _match_by_runs(oversized, rows_per_task)
            return
        candidates = materialize(_drop_surplus_duplicates(oversized))
        pairs = materialize(_find_mutual_best_pairs(candidates))
        yield pairs
        members = _exclude_matched(candidates, pairs)
        n_previous = n_members


def _exclude_matched(members: DataFrame, pairs: DataFrame) -> DataFrame:
    matched = pairs.selectExpr(
        f"stack(2, 'a', a_row_no, 'b', b_row_no) AS (owner_code, {ROW_NO})"
    )
    return members.join(matched, _RECORD, "left_anti")


def _match_by_runs(tangles: DataFrame, rows_per_task: int) -> Iterator[DataFrame]:
    """Split each owner's records into consecutive runs, and match each left run against the right runs in order.

    A record is matched in a later run only if no earlier run has a match for it. The runs are materialized once;
    each iteration reads only the newly scheduled runs and rewrites only the unmatched records of active runs.
    """
    ranked = with_rank(tangles, ["component", "owner_code"], [ROW_NO], "rank")
    with_record_rank = ranked.withColumn(
        "rank", F.min("rank").over(Window.partitionBy(*_RECORD))
    )
    runs = with_record_rank.selectExpr(
        "component", "block", *_RECORD, f"2 * rank div {rows_per_task} AS run"
    )
    stored = materialize(
        runs.repartition("component", *_RUN).sortWithinPartitions("run")
    )
    pending_runs = _collect_runs(stored)
    active = stored.limit(0)
    last_right_run = {}
    while run_pairs := _schedule_run_pairs(
        pending_runs | _collect_runs(active), last_right_run
    ):
        schedule = [
            (owner, run, left)
            for left, right in run_pairs.items()
            for owner, run in (("a", left), ("b", right))
        ]
        new_runs = pending_runs & {(owner, run) for owner, run, _ in schedule}
        working_set = active.unionByName(stored.where(_is_in_runs(new_runs)))
        scheduled = working_set.join(
            F.broadcast(create_local_table(stored.sparkSession, schedule, _SEATS)), _RUN
        )
        pairs = materialize(
            scheduled.groupBy("component", "meeting").applyInPandas(
                kernels.match_greedily, _PAIR
            )
        )
        yield pairs
        previous = active
        active = materialize(_exclude_matched(working_set, pairs))
        release_materialized(previous)
        pending_runs = pending_runs - new_runs
        last_right_run = last_right_run | run_pairs
    release_materialized(stored, active)


def _collect_runs(members: DataFrame) -> set[tuple[str, int]]:
    return set(map(tuple, members.select(_RUN).distinct().collect()))


def _is_in_runs(runs: set[tuple[str, int]]) -> Column:
    left, right = (
        F.col("run").isin([run for owner, run in runs if owner == side])
        for side in "ab"
    )
    return ((F.col("owner_code") == "a") & left) | (
        (F.col("owner_code") == "b") & right
    )


def _schedule_run_pairs(
    runs: set[tuple[str, int]], last_right_run: dict[int, int]
) -> dict[int, int]:
    """Map each left run to its next right run with unmatched records, if all earlier left runs are done with it."""
    left_runs, right_runs = (
        sorted(run for owner, run in runs if owner == side) for side in "ab"
    )
    run_pairs = {}
    min_scheduled_index = len(right_runs)
    for left in left_runs:
        index = bisect_right(right_runs, last_right_run.get(left, -1))
        if index < min_scheduled_index:
            run_pairs[left], min_scheduled_index = right_runs[index], index
    return run_pairs


def _materialize_shared_blocks(members: DataFrame) -> DataFrame:
    """Materialize the members of blocks containing both owners, with their candidate count and first candidate per block."""
    blocks = materialize(
        members.groupBy("block")
        .agg(
            *_min_per_owner(ROW_NO),
            *[
                F.expr(f"count_if(owner_code = '{owner}') AS n_{owner}")
                for owner in "ab"
            ],
        )
        .where("n_a > 0 AND n_b > 0")
    )
    shared_members = skew_safe_lookup(members, blocks, ["block"]).selectExpr(
        *_RECORD,
        "signature",
        "block",
        "IF(owner_code = 'a', n_b, n_a) AS n_partners",
        "IF(owner_code = 'a', b_row_no, a_row_no) AS first_partner",
    )
    shared_members = materialize(shared_members)
    release_materialized(blocks)
    return shared_members


def _drop_surplus_duplicates(members: DataFrame) -> DataFrame:
    """Drop duplicates ranked beyond a record's candidate count. Duplicates are matched in order, so these never match."""
    records = members.groupBy(*_RECORD, "signature").agg(
        F.sum("n_partners").alias("n_partners")
    )
    matchable = with_rank(records, ["signature"], [ROW_NO], "rank").where(
        "rank <= n_partners"
    )
    return members.join(matchable, _RECORD, "left_semi")


def _with_component(members: DataFrame) -> DataFrame:
    """Add a connected component ID. Node IDs are hashes; a collision only merges components and changes no match."""
    nodes = members.selectExpr("*", "xxhash64(signature) AS node")
    edges = nodes.selectExpr("node AS src", "xxhash64(block) AS dst").distinct()
    return skew_safe_lookup(nodes, find_connected_components(edges), ["node"]).drop(
        "node"
    )


def _find_mutual_best_pairs(members: DataFrame) -> DataFrame:
    """Pair the owners' records by rank within each block, stopping when either has an earlier candidate in another block.

    These records are mutual best matches once the preceding pairs are removed. The first left record of a
    connected component is always in such a pair.
    """
    record_window = Window.partitionBy(*_RECORD).orderBy("block")
    first_alternative = F.least(
        F.min("first_partner").over(
            record_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.min("first_partner").over(
            record_window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    with_alternatives = members.select(
        "block", *_RECORD, first_alternative.alias("elsewhere")
    )
    aligned = materialize(
        with_rank(with_alternatives, ["block", "owner_code"], [ROW_NO], "rank")
        .groupBy("block", "rank")
        .agg(*_min_per_owner(ROW_NO), *_min_per_owner("elsewhere"))
        .dropna(subset=["a_row_no", "b_row_no"])
    )
    conflicts = aligned.where("a_elsewhere < b_row_no OR b_elsewhere < a_row_no")
    first_conflicts = conflicts.groupBy("block").agg(F.min("rank").alias("first_doubt"))
    mutual_best = skew_safe_lookup(aligned, first_conflicts, ["block"], "left").where(
        "first_doubt IS NULL OR rank < first_doubt"
    )
    return mutual_best.select("a_row_no", "b_row_no")

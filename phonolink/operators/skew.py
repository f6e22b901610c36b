"""Skew-resistant joins and grouped operations for data in which one key holds a large share of the rows.

Placeholder identities, test records and duplicate IDs make hot keys common. Skew handling never drops rows.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import quoted
from phonolink.runtime import (
    materialize,
    get_shuffle_partitions,
    num_tasks_for_rows,
    num_tasks_for_limit,
)

PROBE_FRACTION = 0.01
MIN_PROBE_HITS = 8
MIN_PAIRS_PER_TASK = 50_000
TILES_PER_TASK = 4

# A key that is absent from one side's sample may still have a few dozen rows on that side.
_HITS_IF_UNSEEN = 0.5

# A hash join is twice as fast as a sort-merge join but cannot spill. It is used as long as each task's hash
# table can be limited to this many narrow rows, about 25 MB, without an excessive number of tasks.
MAX_HASHED_ROWS = 250_000
MAX_HASH_JOIN_TASKS = 20_000

# Maximum rows of one group passed to a task's Python worker, amounting to tens of megabytes.
ROWS_PER_TASK = 500_000

# Small groups are sent to the worker in batches of about this many rows, regardless of table size.
ROWS_PER_BUNDLE = 25_000


class JoinEstimate(NamedTuple):
    """Estimated row count per side and the salt grid dimensions (``_rows``, ``_columns``) of any hot keys."""

    n_left: float
    n_right: float
    grids: DataFrame | None


def probe_sample(df: DataFrame) -> DataFrame:
    """Sample rows to estimate key frequencies. The sample only guides execution and never affects results."""
    return df.sample(PROBE_FRACTION, seed=0)


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns."""
    return F.expr(f"xxhash64({', '.join(map(quoted, keys))})")


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_key_hash", key_hash(keys))


def _restore_join_columns(
    joined: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Drop a join's helper columns and restore the column order: left columns, then right-only columns."""
    joined_columns = set(joined.columns)
    return joined.selectExpr(
        *[
            quoted(name)
            for name in dict.fromkeys(left.columns + right.columns)
            if name in joined_columns
        ]
    )


def skew_safe_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle, which is not the case for a table just grouped by the same keys. Adding the key hash to the
    join keys forces a separate shuffle on each side and gives the sort a cheap leading column.
    """
    joined = _with_key_hash(rows, keys).join(
        _with_key_hash(lookup_df, keys), ["_key_hash", *keys], how
    )
    return _restore_join_columns(joined, rows, lookup_df)


def prepare_hash_join_table(lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare a materialized table with one narrow row per key as the right (build) side of a join on ``keys``.

    Each task's hash table is bounded in size. The left side is streamed and never sorted, whatever its size.
    """
    n_rows = lookup_df.count()
    if n_rows <= MAX_HASHED_ROWS:
        return F.broadcast(lookup_df)
    return lookup_df.repartition(
        num_tasks_for_limit(lookup_df.sparkSession, n_rows, MAX_HASHED_ROWS), *keys
    ).hint("shuffle_hash")


def join_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    probes: Sequence[DataFrame] | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Inner join two tables whose keys may be skewed on both sides.

    A hot key can have a small input but a huge output, which AQE cannot detect. Hot keys are found by
    sampling and salted over a grid of tiles: each left row is assigned to one grid row and each right row
    to one grid column, so every pair is produced in exactly one tile.

    If the keys are expensive to compute, pass the keys of each side's ``probe_sample`` as ``probes``. Set
    ``narrow`` if rows are at most 100 bytes, so that the row count bounds the hash table size.
    """
    estimate = estimate_join(*(probes or map(probe_sample, (left, right))), keys)
    sides = [_with_key_hash(side, keys) for side in (left, right)]
    on = ["_key_hash", *keys]
    if narrow:
        return _restore_join_columns(
            _hash_join(_salt_join_sides(sides, estimate.grids, "left"), on, estimate),
            left,
            right,
        )
    if estimate.grids is None:
        return _restore_join_columns(sides[0].join(sides[1], on), left, right)
    # Spark picks the join strategy for cold keys. Broadcasting hot rows would leave all their tiles in a few tasks.
    cold_sides = [side.join(estimate.grids, "_key_hash", "left_anti") for side in sides]
    hot_sides = _salt_join_sides(sides, estimate.grids, "inner")
    joined_parts = cold_sides[0].join(cold_sides[1], on), hot_sides[0].join(
        hot_sides[1].hint("merge"), on
    )
    return _restore_join_columns(
        joined_parts[0].unionByName(joined_parts[1]), left, right
    )


def _hash_join(
    sides: Sequence[DataFrame], on: Sequence[str], estimate: JoinEstimate
) -> DataFrame:
    n_tasks = get_shuffle_partitions(sides[0].sparkSession)
    n_tasks *= (
        int(min(estimate.n_left, estimate.n_right) // (n_tasks * MAX_HASHED_ROWS)) + 1
    )
    if n_tasks > MAX_HASH_JOIN_TASKS:
        return sides[0].join(sides[1].hint("merge"), on)
    sides, build_index = [side.repartition(n_tasks, *on) for side in sides], int(
        estimate.n_right <= estimate.n_left
    )
    sides[build_index] = sides[build_index].hint("shuffle_hash")
    return sides[0].join(sides[1], on)


def estimate_join(
    left_sample: DataFrame, right_sample: DataFrame, keys: Sequence[str]
) -> JoinEstimate:
    """Estimate a join's input sizes and hot keys from a sample of each side.

    A key is hot if it produces more pairs than the number of rows an average task reads.
    """
    hash_col = key_hash(keys).alias("key_hash")
    key_stats = (
        left_sample.select(hash_col, F.expr("true AS is_left"))
        .union(right_sample.select(hash_col, F.lit(False)))
        .rollup("key_hash")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr(
                f"greatest(count_if(is_left), {_HITS_IF_UNSEEN}D) / {PROBE_FRACTION}D AS n_left"
            ),
            F.expr(
                f"greatest(count_if(NOT is_left), {_HITS_IF_UNSEEN}D) / {PROBE_FRACTION}D AS n_right"
            ),
        )
        .where(f"hits >= {MIN_PROBE_HITS}")
        .selectExpr("*", "n_left * n_right AS n_pairs")
    )
    total_exprs = [
        f"max(IF(key_hash IS NULL, {name}, 0))" for name in ("n_left", "n_right")
    ]
    summary = key_stats.selectExpr(
        *total_exprs, "max(IF(key_hash IS NULL, 0, n_pairs))"
    ).first()
    n_left, n_right, max_key_pairs = (estimate or 0 for estimate in summary)
    n_tasks = get_shuffle_partitions(left_sample.sparkSession)
    pairs_per_task = max((n_left + n_right) / n_tasks, MIN_PAIRS_PER_TASK)
    if max_key_pairs <= pairs_per_task:
        return JoinEstimate(n_left, n_right, None)
    # Row replication is lowest when the grid's dimensions are proportional to the two sides' row counts.
    grids = (
        key_stats.where(F.isnotnull("key_hash") & (F.col("n_pairs") > pairs_per_task))
        .withColumn(
            "tiles",
            F.ceil(
                TILES_PER_TASK
                * F.least(F.col("n_pairs") / pairs_per_task, F.lit(n_tasks))
            ),
        )
        .selectExpr(
            "*", "int(least(ceil(sqrt(tiles * n_left / n_right)), tiles)) AS _rows"
        )
        .selectExpr(
            "key_hash AS _key_hash", "_rows", "int(ceil(tiles / _rows)) AS _columns"
        )
    )
    return JoinEstimate(n_left, n_right, materialize(grids))


def _salt_join_sides(
    sides: Sequence[DataFrame], grids: DataFrame | None, how: str
) -> Sequence[DataFrame]:
    if grids is None:
        return sides
    return _salt_side(sides[0], grids, how, "_rows", "_columns"), _salt_side(
        sides[1], grids, how, "_columns", "_rows"
    )


def _salt_side(
    side: DataFrame, grids: DataFrame, how: str, salt_axis: str, spans: str
) -> DataFrame:
    """Assign each row one position on its grid's ``salt_axis`` and replicate it along the ``spans`` axis.

    The tile coordinates are mixed into the key hash. The salt depends on the row's values and partition ID,
    not on row order, so it is deterministic across task retries.
    """
    columns = [quoted(name) for name in side.columns if name != "_key_hash"]
    return (
        side.selectExpr(
            "*", f"xxhash64(spark_partition_id(), {', '.join(columns)}) AS _salt"
        )
        .join(grids, "_key_hash", how)
        .selectExpr(
            *columns,
            "_key_hash",
            f"int(pmod(_salt, coalesce({salt_axis}, 1))) AS {salt_axis}",
            f"explode(sequence(0, coalesce({spans}, 1) - 1)) AS {spans}",
        )
        .selectExpr(*columns, "xxhash64(_key_hash, _rows, _columns) AS _key_hash")
    )


def apply_to_small_groups(
    rows: DataFrame,
    key: str,
    kernel: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    rows_per_task: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Apply ``kernel`` to batches of complete groups, skipping groups larger than ``rows_per_task``.

    Returns the kernel's output and the rows of the oversized groups, or ``None`` if there are no such groups.
    """
    group_sizes = rows.groupBy(key).count()
    is_large = f"count > {rows_per_task}"
    n_small_rows, n_large_groups = group_sizes.selectExpr(
        f"sum(IF({is_large}, 0, count))", f"count_if({is_large})"
    ).first()
    oversized_rows = None
    if n_large_groups:
        large_groups = materialize(group_sizes.where(is_large))
        rows, oversized_rows = skew_safe_lookup(
            rows, large_groups, [key], "left_anti"
        ), skew_safe_lookup(rows, large_groups, [key], "left_semi")
    spark = rows.sparkSession
    batch_size = min(rows_per_task, ROWS_PER_BUNDLE)
    n_batches = max(
        (n_small_rows or 0) // (batch_size + 1) + 1,
        num_tasks_for_rows(spark, n_small_rows or 0),
    )
    n_tasks = min(n_batches, get_shuffle_partitions(spark))
    batched = rows.selectExpr(
        "*", f"int(pmod(xxhash64({quoted(key)}), {n_batches})) AS _bundle"
    )
    return (
        batched.repartitionById(n_tasks, "_bundle")
        .groupBy("_bundle")
        .applyInPandas(kernel, schema),
        oversized_rows,
    )

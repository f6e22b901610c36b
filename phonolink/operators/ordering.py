"""Sorting and row numbering that avoid moving a whole table, or one large group, into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonolink.operators.skew import (
    PROBE_FRACTION,
    key_hash,
    skew_safe_lookup,
    probe_sample,
)
from phonolink.runtime import (
    create_local_table,
    materialize,
    checkpoint_partitions,
    get_shuffle_partitions,
)

MAX_GROUP_ROWS = 20_000


def repartition_even_ranges(
    df: DataFrame, order_by: Sequence[Column | str], tasks: int | None = None
) -> DataFrame:
    """Range-partition ``df`` evenly. Ties may span partitions, so heavily duplicated rows do not cause skew.

    The partition count is fixed because duplicates compress so well that adaptive execution would coalesce them.
    """
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    return tagged_df.repartitionByRange(
        tasks or get_shuffle_partitions(df.sparkSession), *order_by, "_source"
    ).drop("_source")


def sort_evenly(
    df: DataFrame, order_by: Sequence[Column | str], tasks: int | None = None
) -> DataFrame:
    """Sort ``df`` globally into ``tasks`` balanced partitions, regardless of how many rows tie."""
    return repartition_even_ranges(df, order_by, tasks).sortWithinPartitions(*order_by)


def with_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` evenly by ``order_by`` and add the partition ID as ``_slice``.

    A window over a slice is bounded regardless of group size. There are no more slices than shuffle
    partitions, so a table with a row or two per slice is safe to broadcast. Range boundaries are sampled, so
    materialize the result before reusing it.
    """
    return repartition_even_ranges(df, order_by).withColumn(
        "_slice", F.spark_partition_id()
    )


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, following and preserving the current order of ``df``."""
    tagged_df = checkpoint_partitions(
        df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        tagged_df.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    start_row_nos = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (partition_id, start - min_serial)
        for (partition_id, min_serial, _), start in zip(partition_stats, start_row_nos)
    ]
    return (
        tagged_df.join(
            F.broadcast(
                create_local_table(df.sparkSession, offsets, "_slice int, _shift long")
            ),
            "_slice",
        )
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Number the rows of each group from 1, handling skewed groups. Group keys must not be null.

    Groups of up to about ``max_group_rows`` rows use a regular window. Larger groups are detected by
    sampling and numbered across range partitions.
    """
    sample_counts = (
        probe_sample(df).groupBy(key_hash(group_cols).alias("_group_hash")).count()
    )
    large_groups = sample_counts.filter(
        F.col("count") > max_group_rows * PROBE_FRACTION
    ).drop("count")
    rank = (
        F.row_number()
        .over(Window.partitionBy(key_hash(group_cols), *group_cols).orderBy(*order_by))
        .cast("long")
    )
    if large_groups.isEmpty():
        return df.withColumn(output_col, rank)

    hashed_df, large_groups = df.withColumn(
        "_group_hash", key_hash(group_cols)
    ), materialize(large_groups)
    regular_df, skewed_df = (
        skew_safe_lookup(hashed_df, large_groups, ["_group_hash"], how).drop(
            "_group_hash"
        )
        for how in ("anti", "semi")
    )
    return regular_df.withColumn(output_col, rank).union(
        _rank_in_slices(skewed_df, group_cols, order_by, output_col)
    )


def _rank_in_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Rank each row as its row number within its slice and group, plus the group's row count in earlier slices."""
    sliced_df = materialize(with_range_slices(df, [*group_cols, *order_by]))
    slice_keys = ["_slice", *group_cols]
    running_total = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = (
        sliced_df.groupBy(slice_keys)
        .agg(F.count("*").alias("_size"))
        .withColumn("_offset", running_total - F.col("_size"))
    )
    numbered_df = sliced_df.withColumn(
        "_place",
        F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_by)),
    )
    return numbered_df.join(offsets, slice_keys).select(
        *df.columns, (F.col("_offset") + F.col("_place")).alias(output_col)
    )

"""Linkage statistics for every attribute subset, computed from join key frequencies."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import sql_string_literal
from phonolink.functions.phonetic import integer_code_columns, to_bitmask
from phonolink.operators.lanes import plan_partition_keys, aggregate_key_counts
from phonolink.operators.records import union_all
from phonolink.operators.skew import ROWS_PER_TASK, probe_sample
from phonolink.runtime import create_local_table, materialize, num_tasks_for_limit

# ``n_pairs`` is a decimal because low-cardinality keys on large tables can overflow a long.
_KEY_COUNTS_SCHEMA = "mask int, n_keys long, n_pairs decimal(38), n_a_linked long, n_b_linked long, n_a_keys long"


def all_masks(width: int) -> range:
    """Return the bitmask of every non-empty subset of ``width`` attributes."""
    return range(1, 1 << width)


def mask_to_attributes(mask: int, attributes: Sequence[str]) -> list[str]:
    """Return the attributes selected by a bitmask, in table order."""
    return [name for position, name in enumerate(attributes) if mask >> position & 1]


def mask_label(mask_sql: str, attributes: Sequence[str]) -> Column:
    """Return a column with the comma-separated names of the attributes selected by a bitmask."""
    name_exprs = [
        f"IF(bit_get({mask_sql}, {bit}) = 1, {sql_string_literal(name)}, NULL)"
        for bit, name in enumerate(attributes)
    ]
    return F.expr(f"concat_ws(',', {', '.join(name_exprs)})")


def compute_key_overlaps(
    signature_counts: DataFrame, width: int, required: int = 0
) -> DataFrame:
    """Aggregate ``group_by_signature`` output into one row per ``mask`` that includes the ``required`` bits.

    ``n_keys`` counts the keys present for both owners, ``n_pairs`` their pairs, ``n_a_linked`` and
    ``n_b_linked`` their rows, and ``n_a_keys`` all keys of the left owner.

    Keys with two high-cardinality attributes are mostly unique, so they are counted under shared partition keys
    instead of being shuffled individually. The other keys repeat and benefit from map-side aggregation, because
    the rows are range-partitioned by the lowest-cardinality codes.
    """
    spark = signature_counts.sparkSession
    code_cols = [f"code_{position}" for position in range(width)]
    masks = [mask for mask in all_masks(width) if mask & required == required]
    materialized_df = materialize(
        signature_counts.select("n_a", "n_b", *integer_code_columns(width))
    )
    n_rows, *cardinalities = materialized_df.agg(
        F.count("*"), *[F.approx_count_distinct(name, 0.15) for name in code_cols]
    ).first()
    by_cardinality = sorted(range(width), key=cardinalities.__getitem__)
    # Each row is counted once per mask, so adaptive query execution would underestimate the work from its byte size.
    codes_df = materialized_df.repartitionByRange(
        num_tasks_for_limit(spark, n_rows, ROWS_PER_TASK),
        *[code_cols[i] for i in by_cardinality],
    )
    partition_keys = plan_partition_keys(masks, 2, among=to_bitmask(by_cardinality[2:]))
    low_cardinality_masks = [
        mask
        for mask in masks
        if not any(mask in covered for covered in partition_keys.values())
    ]
    size_dfs = (
        [_count_key_sizes_by_grouping(codes_df, low_cardinality_masks, code_cols)]
        if low_cardinality_masks
        else []
    )
    size_dfs += (
        [
            _count_key_sizes_by_partition_key(
                codes_df, probe_sample(materialized_df), partition_keys, code_cols
            )
        ]
        if partition_keys
        else []
    )
    # Most keys share a few (n_a, n_b) combinations, so the decimal arithmetic runs on few rows.
    counts_df = (
        union_all(size_dfs)
        .filter("n_a > 0")
        .selectExpr(
            "mask",
            "IF(n_b > 0, count, 0) AS n_keys",
            "CAST(count * n_a AS DECIMAL(18)) * CAST(n_b AS DECIMAL(18)) AS n_pairs",
            "IF(n_b > 0, count * n_a, 0) AS n_a_linked",
            "count * n_b AS n_b_linked",
            "count AS n_a_keys",
        )
    )
    zeros_df = create_local_table(
        spark, [(mask, 0, 0, 0, 0, 0) for mask in masks], _KEY_COUNTS_SCHEMA
    )
    return (
        zeros_df.union(counts_df)
        .groupBy("mask")
        .agg(*[F.sum(name).alias(name) for name in counts_df.columns[1:]])
    )


def _count_key_sizes_by_grouping(
    codes_df: DataFrame, masks: Sequence[int], code_cols: Sequence[str]
) -> DataFrame:
    """Count the keys per ``mask`` and pair of row counts (``n_a``, ``n_b``), using grouping sets."""
    mask_col = (
        (all_masks(len(code_cols))[-1] - F.grouping_id()).cast("int").alias("mask")
    )
    grouped = codes_df.groupingSets(
        [mask_to_attributes(mask, code_cols) for mask in masks], *reversed(code_cols)
    )
    return (
        grouped.agg(mask_col, F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"))
        .groupBy("mask", "n_a", "n_b")
        .count()
    )


def _count_key_sizes_by_partition_key(
    codes_df: DataFrame,
    sample_df: DataFrame,
    lanes: dict[int, list[int]],
    code_cols: Sequence[str],
) -> DataFrame:
    """Count the keys per ``mask``, ``n_a`` and ``n_b`` for the masks in ``lanes``, packing two codes per long."""
    partition_hashes = F.array(
        *[
            F.xxhash64(
                F.lit(partition_key), *mask_to_attributes(partition_key, code_cols)
            )
            for partition_key in lanes
        ]
    )
    exploded_dfs = [
        df.select("*", F.posexplode(partition_hashes).alias("_lane_no", "_lane"))
        for df in (codes_df, sample_df)
    ]
    masked_codes = [
        f"IF(key_no & {1 << i} = 0, 0L, shiftleft(bigint({name}), {i % 2 * 32}))"
        for i, name in enumerate(code_cols)
    ]
    packed_key = [F.expr(" | ".join(pair)) for pair in batched(masked_codes, 2)]
    return aggregate_key_counts(
        *exploded_dfs, list(lanes.values()), packed_key, ["n_a", "n_b"]
    ).withColumnRenamed("key_no", "mask")

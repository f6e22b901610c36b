"""Tolerant linkage: match records that differ in one or two attributes.

A *block* is the set of records that agree on a blocking key, which is a subset of the attributes. Two
records agree on all but one attribute exactly when they share a leave-one-out block, so equi-joins find
every such pair without comparing any others. Jobs that only need match counts never generate pairs.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, has_real_id, is_present, is_usable
from phonolink.functions.digests import row_fingerprint
from phonolink.functions.phonetic import (
    CODE_LENGTH,
    MISSING_CODE,
    agreement_mask,
    code_hash_columns,
    missing_mask,
    to_bitmask,
)
from phonolink.model import ATTRIBUTES, ID, ROW_NO
from phonolink.operators.encoding import sign_usable, with_signature
from phonolink.operators.lanes import (
    repartition_by_key,
    hash_sql,
    plan_partition_keys,
    estimate_skew,
    explode_partition_keys,
)
from phonolink.operators.linking import (
    resolve_link_attributes,
    pair_on,
    prefix_columns,
    group_by_signature,
    union_signed_rows,
)
from phonolink.operators.records import (
    as_strings,
    filter_without_pushdown,
    union_owners,
)
from phonolink.operators.skew import (
    MAX_HASH_JOIN_TASKS,
    MAX_HASHED_ROWS,
    MIN_PROBE_HITS,
    join_pairs,
    skew_safe_lookup,
    probe_sample,
)
from phonolink.runtime import materialize, run_concurrently, num_tasks_for_limit

_WILDCARD_CODE = "*" * CODE_LENGTH


def leave_one_out_keys(attributes: Sequence[str]) -> list[tuple[str, ...]]:
    """Return every combination of attributes that omits exactly one."""
    return list(combinations(attributes, len(attributes) - 1))


def with_comparison(pairs: DataFrame, n_attributes: int) -> DataFrame:
    """Replace each pair's signatures with bit masks of matching (``agreement``) and missing (``gaps``) attributes."""
    return pairs.withColumns(
        {
            "agreement": agreement_mask("a_signature", "b_signature", n_attributes),
            "gaps": missing_mask("a_signature", n_attributes).bitwiseOR(
                missing_mask("b_signature", n_attributes)
            ),
        }
    ).drop("a_signature", "b_signature")


def find_agreeing_pairs(
    left: DataFrame,
    right: DataFrame,
    blocking_keys: Sequence[Sequence[str]],
    attributes: Sequence[str] = ATTRIBUTES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the row numbers and comparison masks of all record pairs that agree on at least one blocking key.

    Each side is a person table, with a ``signature`` in place of the attributes if it is already encoded. The
    narrow columns in ``keep`` are passed through as ``a_...`` and ``b_...`` to avoid another join.

    A pair is kept only in the block of the first key that it agrees on. This deduplicates the pairs without
    shuffling them and discards false matches caused by block hash collisions.

    A record is shuffled once per partition key (``_lane``), not once per blocking key. Only partition key values
    that are skewed or contain a hot block fall back to a salted join on individual blocks.
    """
    n_attributes = len(attributes)
    masks = [
        to_bitmask({attributes.index(name) for name in key}) for key in blocking_keys
    ]
    partition_keys = plan_partition_keys(
        masks, (min(map(int.bit_count, masks)) + 1) // 2
    )
    partition_key_index = {
        mask: index
        for index, covered_masks in enumerate(partition_keys.values())
        for mask in covered_masks
    }
    blocks_sql = ", ".join(
        f"IF(_lane_no = {partition_key_index[mask]}, {hash_sql(mask)}, NULL)"
        for mask in masks
    )
    columns = [ROW_NO, "signature", *keep]
    on = ["block", "key_no"]

    def with_partition_keys(records: DataFrame) -> DataFrame:
        signature_df = (
            records
            if "signature" in records.columns
            else with_signature(records, attributes)
        )
        return explode_partition_keys(
            signature_df.select(columns), partition_keys, n_attributes
        )

    def explode_blocks(keyed: DataFrame, *extra_cols: str) -> DataFrame:
        hashed = keyed.select("*", *code_hash_columns(n_attributes))
        exploded = hashed.selectExpr(
            *columns, *extra_cols, f"posexplode(array({blocks_sql})) AS (key_no, block)"
        )
        return exploded.filter("block IS NOT NULL")

    sides = {"a": with_partition_keys(left), "b": with_partition_keys(right)}
    samples = {
        side: explode_blocks(with_partition_keys(probe_sample(rows)), "_lane")
        for side, rows in zip(sides, (left, right))
    }
    skewed_keys, row_counts = _estimate_block_skew(union_owners(samples))
    n_tasks = num_tasks_for_limit(
        left.sparkSession,
        min(row_counts) * len(partition_key_index) / len(partition_keys),
        MAX_HASHED_ROWS,
    )
    partitioned = [
        prefix_columns(
            explode_blocks(
                repartition_by_key(
                    keyed, min(n_tasks, MAX_HASH_JOIN_TASKS), skewed_keys
                ),
                "_task",
            ),
            side,
            [*on, "_task"],
        )
        for side, keyed in sides.items()
    ]
    smaller_index = int(row_counts[1] <= row_counts[0])
    partitioned[smaller_index] = partitioned[smaller_index].hint(
        "shuffle_hash" if n_tasks <= MAX_HASH_JOIN_TASKS else "merge"
    )
    pairs = partitioned[0].join(partitioned[1], [*on, "_task"]).drop("_task")
    if skewed_keys is not None:
        skewed_sides = [
            prefix_columns(
                explode_blocks(keyed.join(skewed_keys, "_lane", "semi")), side, on
            )
            for side, keyed in sides.items()
        ]
        skewed_samples = [
            sample.join(skewed_keys, "_lane", "semi") for sample in samples.values()
        ]
        pairs = pairs.unionByName(
            join_pairs(*skewed_sides, on, skewed_samples, narrow=True)
        )
    when_clauses = [
        f"WHEN agreement & {mask} = {mask} THEN {index}"
        for index, mask in enumerate(masks)
    ]
    return filter_without_pushdown(
        with_comparison(pairs, n_attributes),
        F.expr(f"key_no = CASE {' '.join(when_clauses)} END"),
    ).drop(*on)


def _estimate_block_skew(sample: DataFrame) -> tuple[DataFrame | None, list[float]]:
    """Return the partition key values that are skewed or contain a hot block, and each owner's estimated row count.

    The row counts are totals across all partition keys.
    """
    count_cols = ["n_a", "n_b"]
    block_counts = sample.groupBy("_lane", "key_no", "block").agg(
        *[F.expr(f"count_if(owner_code = '{owner}') AS n_{owner}") for owner in "ab"]
    )
    key_counts = block_counts.groupBy("_lane", "key_no").agg(
        *[F.sum(name).alias(name) for name in count_cols],
        F.expr("max(n_a + n_b) AS most"),
    )
    partition_counts = key_counts.groupBy("_lane").agg(
        *[F.max(name).alias(name) for name in (*count_cols, "most")]
    )
    return estimate_skew(
        partition_counts, count_cols, is_hot=f"most >= {MIN_PROBE_HITS}"
    )


def odd_attribute(attributes: Sequence[str]) -> Column:
    """Return the name of the first attribute not set in a pair's ``agreement`` mask, or null if all match."""
    return F.coalesce(
        *[
            F.when(F.bit_get("agreement", F.lit(position)) == 0, name)
            for position, name in enumerate(attributes)
        ]
    )


def link_all_but_one(
    left: DataFrame, right: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the record pairs with at most one mismatched or missing attribute."""
    sides_with_ids = [records.filter(has_real_id()) for records in (left, right)]
    return find_agreeing_pairs(
        *sides_with_ids, leave_one_out_keys(attributes), attributes
    ).select(
        "a_row_no",
        "b_row_no",
        F.bit_count("agreement").alias("n_agree"),
        odd_attribute(attributes).alias("odd_attribute"),
    )


def select_published_cells(
    published: DataFrame, id_col: str, on: Sequence[str]
) -> DataFrame:
    """Select a published table's real IDs and ``cells``: a 32-byte fingerprint per raw value, or null if missing."""
    if len(on) < 2:
        raise ValueError("a tolerant link needs at least two attributes")
    cells = F.array(*[F.when(is_present(name), row_fingerprint([name])) for name in on])
    return (
        as_strings(published)
        .filter(has_real_id(id_col))
        .select(cell(id_col).alias(ID), cells.alias("cells"))
    )


def explode_cell_blocks(rows: DataFrame, n_attributes: int) -> DataFrame:
    """Explode the output of ``select_published_cells`` into one row per ``left_out`` cell.

    ``odd`` holds the omitted cell and ``block`` is the hash of the remaining cells.
    """
    remaining_cells = [
        ", ".join(
            f"cells[{position}]"
            for position in range(n_attributes)
            if position != left_out
        )
        for left_out in range(n_attributes)
    ]
    blocks_sql = ", ".join(
        f"unhex(sha2(concat(binary('{left_out}:'), {cells}), 256))"
        for left_out, cells in enumerate(remaining_cells)
    )
    exploded = rows.selectExpr(
        "*", f"posexplode(array({blocks_sql})) AS (left_out, block)"
    ).filter("block IS NOT NULL")
    return exploded.withColumn("odd", F.expr("cells[left_out]")).drop("cells")


def link_tolerantly(
    left: DataFrame, right: DataFrame, id_col: str, on: Sequence[str] | None = None
) -> DataFrame:
    """Link like ``link_all_but_one`` using only two published tables, returning ``left_id`` and ``right_id`` pairs.

    Cells are compared verbatim, as in ``link``, so the result includes every exact link.
    """
    on = resolve_link_attributes(left, right, id_col, on)
    sides = run_concurrently(
        left.sparkSession,
        materialize,
        [select_published_cells(df, id_col, on) for df in (left, right)],
    )
    pairs = pair_on(
        *sides, ["block", "left_out"], lambda rows: explode_cell_blocks(rows, len(on))
    )
    all_agree = F.expr("(a_odd = b_odd) IS TRUE")
    return pairs.filter(~all_agree | (F.col("left_out") == 0)).select(
        F.col(f"a_{ID}").alias("left_id"),
        F.col(f"b_{ID}").alias("right_id"),
        (len(on) - 1 + all_agree.cast("int")).alias("n_agree"),
        F.when(~all_agree, F.get(F.lit(list(on)), "left_out")).alias("odd_attribute"),
    )


def explode_blocking_keys(signature_df: DataFrame, n_attributes: int) -> DataFrame:
    """Emit one row per ``left_out`` attribute with the other codes as ``block``, skipping blocks with missing codes."""
    blocks_sql = ", ".join(
        f"overlay(signature, '{_WILDCARD_CODE}', {position * CODE_LENGTH + 1})"
        for position in range(n_attributes)
    )
    exploded = signature_df.selectExpr(
        "*", f"posexplode(array({blocks_sql})) AS (left_out, block)"
    )
    return exploded.filter(~F.col("block").contains(MISSING_CODE))


def find_block_members(
    groups: DataFrame, n_attributes: int, **aggregates: Column
) -> DataFrame:
    """Return each signature group once per block in which the other owner has rows with a different signature.

    ``near_a`` and ``near_b`` count each owner's rows among the block's other signatures, and ``aggregates``
    are also computed over the block. Members of a block differ in a single code, so its size is bounded
    by the number of distinct codes, regardless of the number of underlying records.
    """
    block_window = Window.partitionBy(F.xxhash64("block"), "block")
    members = explode_blocking_keys(groups, n_attributes).withColumns(
        {
            "near_a": F.sum("n_a").over(block_window) - F.col("n_a"),
            "near_b": F.sum("n_b").over(block_window) - F.col("n_b"),
            **{
                name: aggregate.over(block_window)
                for name, aggregate in aggregates.items()
            },
        }
    )
    return members.filter("(n_a > 0 AND near_b > 0) OR (n_b > 0 AND near_a > 0)").drop(
        "block"
    )


def link_mutual_best(
    left: DataFrame, right: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return pairs in which each record is the other's unique best match, with the number of competing candidates.

    Candidates differ in at most one attribute. Each record with no duplicate on its own side selects its
    unique best candidate, if any, using counts alone. A pair selected from both sides is a link.
    """
    n_attributes = len(attributes)
    groups = materialize(group_by_signature(union_signed_rows(left, right, attributes)))
    neighbours = (
        find_block_members(
            groups,
            n_attributes,
            near_a_row_no=F.min("a_row_no"),
            near_b_row_no=F.min("b_row_no"),
        )
        .groupBy("signature")
        .agg(
            *[F.sum(name).alias(name) for name in ("near_a", "near_b")],
            *[F.min(name).alias(name) for name in ("near_a_row_no", "near_b_row_no")],
        )
    )

    def best_match_sql(side: str, other_side: str) -> str:
        row_nos = {
            side: f"{side}_row_no",
            other_side: f"coalesce({other_side}_row_no, near_{other_side}_row_no)",
        }
        return f"""IF(
            n_{side} = 1 AND (n_{other_side} = 1 OR (n_{other_side} = 0 AND near_{other_side} = 1)),
            struct(
                {row_nos["a"]} AS a_row_no,
                {row_nos["b"]} AS b_row_no,
                IF(n_{other_side} = 1, {n_attributes}, {n_attributes - 1}) AS n_agree,
                n_{other_side} + near_{other_side} - 1 AS n_rivals),
            NULL)"""

    return (
        groups.join(neighbours, "signature", "left")
        .fillna(0, ["near_a", "near_b"])
        .selectExpr(
            f"inline(array({best_match_sql('a', 'b')}, {best_match_sql('b', 'a')}))"
        )
        .filter(F.col("n_agree").isNotNull())
        .groupBy("a_row_no", "b_row_no", "n_agree")
        .agg(F.sum("n_rivals").alias("n_rivals"), F.count("*").alias("times_named"))
        .filter(F.col("times_named") == 2)
        .drop("times_named")
    )


def unlinked_records(
    left: DataFrame, right: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return records with no exact match, with a ``reason`` of ``unusable``, ``near_miss`` or ``no_partner``."""
    records = union_owners({"a": left, "b": right})
    groups = materialize(
        group_by_signature(union_signed_rows(left, right, attributes)).select(
            "signature", "n_a", "n_b"
        )
    )
    is_unmatched = (F.col("n_a") == 0) | (F.col("n_b") == 0)
    near_misses = (
        find_block_members(groups, len(attributes))
        .filter(is_unmatched)
        .select("signature")
        .distinct()
    )
    reasons = near_misses.withColumn("reason", F.lit("near_miss")).union(
        groups.filter(~is_unmatched).select("signature", F.lit("linked"))
    )
    usable = skew_safe_lookup(
        sign_usable(records, attributes), reasons, ["signature"], "left"
    ).fillna({"reason": "no_partner"})
    unusable = records.filter(~is_usable(attributes)).withColumn(
        "reason", F.lit("unusable")
    )
    columns = ["owner_code", ROW_NO, ID, "reason"]
    return (
        usable.filter(F.col("reason") != "linked")
        .select(columns)
        .union(unusable.select(columns))
    )

"""Shared partition keys, for processing many overlapping keys while shuffling only a few copies of each row.

Rows that match on a key also match on every subset of its attributes, so a subset common to several keys can serve
as their partition key (a *lane* in column and parameter names). Each row is shuffled once per partition key and is
exploded into the full keys only inside its task, where all rows with those keys are co-located. A partition key
value that is too frequent for one task is *skewed*, and its rows are shuffled by each full key instead.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import cell
from phonolink.functions.phonetic import code_hash_columns, to_bitmask
from phonolink.operators.skew import PROBE_FRACTION
from phonolink.runtime import materialize, num_tasks_for_limit

MAX_LANE_ROWS = 50_000

# Target number of exploded rows for one task to group or sort (about 200 MB).
KEYS_PER_TASK = 1_000_000


def set_bit_positions(mask: int) -> list[int]:
    """Return the positions of the set bits in ``mask``."""
    return [position for position in range(mask.bit_length()) if mask >> position & 1]


def plan_partition_keys(
    masks: Iterable[int], size: int, among: int = -1
) -> dict[int, list[int]]:
    """Greedily choose partition keys of ``size`` attributes from ``among`` and map each to the keys it covers.

    All keys are bitmasks. A key with fewer than ``size`` attributes in ``among`` is left unassigned; every other
    key is assigned to exactly one partition key.
    """
    partition_keys, uncovered = {}, list(dict.fromkeys(masks))
    while subset_counts := Counter(
        subset
        for mask in uncovered
        for subset in combinations(set_bit_positions(mask & among), size)
    ):
        partition_key = to_bitmask(max(subset_counts, key=subset_counts.get))
        partition_keys[partition_key] = [
            mask for mask in uncovered if mask & partition_key == partition_key
        ]
        uncovered = [
            mask for mask in uncovered if mask & partition_key != partition_key
        ]
    return partition_keys


def hash_sql(mask: int) -> str:
    """Build SQL that XORs the ``code_hash_columns`` selected by ``mask``; it yields null if any code is missing."""
    return (
        " ^ ".join(f"hash_{position}" for position in set_bit_positions(mask)) or "0L"
    )


def explode_partition_keys(
    signatures_df: DataFrame, lanes: Iterable[int], width: int
) -> DataFrame:
    """Emit each row once per partition key with no missing codes, adding its index ``_lane_no`` and hash ``_lane``."""
    exploded_hashes = F.expr(
        f"posexplode(array({', '.join(map(hash_sql, lanes))})) AS (_lane_no, _lane)"
    )
    return (
        signatures_df.select("*", *code_hash_columns(width))
        .select(*map(cell, signatures_df.columns), exploded_hashes)
        .filter("_lane IS NOT NULL")
    )


def explode_key_numbers(key_numbers: Iterable[Sequence[int]]) -> Column:
    """Explode each row into the ``key_numbers`` listed for its partition key."""
    arrays_sql = ", ".join(
        f"array({', '.join(map(str, numbers))})" for numbers in key_numbers
    )
    return F.explode(F.expr(f"array({arrays_sql})[_lane_no]"))


def estimate_skew(
    sample_counts: DataFrame, count_cols: Sequence[str], is_hot: str = "false"
) -> tuple[DataFrame | None, list[float]]:
    """Return the skewed ``_lane`` values (or ``None``) and estimated totals, from sampled row counts per value."""
    is_skewed = F.expr(
        f"{' + '.join(count_cols)} > {MAX_LANE_ROWS * PROBE_FRACTION} OR {is_hot}"
    )
    n_skewed, *totals = sample_counts.agg(
        F.count_if(is_skewed), *map(F.sum, count_cols)
    ).first()
    skewed_keys = (
        materialize(sample_counts.filter(is_skewed).select("_lane"))
        if n_skewed
        else None
    )
    return skewed_keys, [(total or 0) / PROBE_FRACTION for total in totals]


def repartition_by_key(
    exploded_df: DataFrame, tasks: int, skewed_keys: DataFrame | None = None
) -> DataFrame:
    """Co-locate the rows of each partition key value in one ``_task``, dropping those in ``skewed_keys``.

    Joins, aggregations and windows that include ``_task`` in their keys need no further shuffle.
    """
    if skewed_keys is not None:
        exploded_df = exploded_df.join(skewed_keys, "_lane", "left_anti")
    return (
        exploded_df.withColumn("_task", F.expr(f"int(pmod(_lane, {tasks}))"))
        .drop("_lane")
        .repartitionById(tasks, "_task")
    )


def aggregate_key_counts(
    exploded_df: DataFrame,
    sample_df: DataFrame,
    key_numbers: Sequence[Sequence[int]],
    key: Sequence[Column],
    count_cols: Sequence[str],
    loose: Sequence[int] = (),
) -> DataFrame:
    """Sum ``count_cols`` per key value. Return ``key_no``, the sums, and the ``count`` of values with those sums.

    ``key_numbers`` lists the keys under each partition key, and ``key`` computes a row's value for a ``key_no``.
    ``sample_df`` is a ``probe_sample`` of the rows, exploded like ``exploded_df``. Sums are final within each task,
    except for skewed partition key values and the ``loose`` keys, which do not contain their partition key.
    Only those are shuffled again by key.
    """
    skewed_keys, [n_rows] = estimate_skew(sample_df.groupBy("_lane").count(), ["count"])
    if skewed_keys is None:
        flagged_df = exploded_df.withColumn("_split", F.lit(False))
    else:
        salted_key = F.xxhash64(F.spark_partition_id(), *map(cell, exploded_df.columns))
        flagged_df = exploded_df.join(
            skewed_keys.withColumn("_split", F.lit(True)), "_lane", "left"
        ).withColumns(
            {
                "_lane": F.when(F.col("_split"), salted_key).otherwise(F.col("_lane")),
                "_split": F.isnotnull("_split"),
            }
        )
    tasks = num_tasks_for_limit(
        exploded_df.sparkSession,
        n_rows * sum(map(len, key_numbers)) / len(key_numbers),
        KEYS_PER_TASK,
    )
    key_cols = {f"_key_{i}": col for i, col in enumerate(key)}
    sums = [F.sum(name).alias(name) for name in count_cols]
    task_sums_df = (
        repartition_by_key(flagged_df, tasks)
        .withColumn("key_no", explode_key_numbers(key_numbers))
        .withColumns(
            key_cols | {"_split": F.col("_split") | F.col("key_no").isin(list(loose))}
        )
        .groupBy("_task", "_split", "key_no", *key_cols)
        .agg(*sums)
    )
    # Merge values split across tasks by key. The rest are already final, so group them by their sums.
    split_group_cols = [F.when(F.col("_split"), F.col(name)) for name in key_cols]
    unsplit_group_cols = [F.when(~F.col("_split"), F.col(name)) for name in count_cols]
    merged_df = task_sums_df.groupBy(
        "_split", "key_no", *split_group_cols, *unsplit_group_cols
    ).agg(*sums, F.expr("IF(_split, 1, count(*)) AS count"))
    return merged_df.selectExpr(
        "key_no", *[f"{name} div count AS {name}" for name in count_cols], "count"
    )

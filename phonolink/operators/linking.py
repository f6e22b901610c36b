"""Exact record linkage: two records match when they agree on every selected attribute."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, has_real_id, is_present, is_usable
from phonolink.functions.digests import row_fingerprint
from phonolink.functions.phonetic import codes_at, phonetic_signature
from phonolink.functions.text import standardize_text
from phonolink.model import ATTRIBUTES, ID, NAME_ATTRIBUTES, ROW_NO
from phonolink.operators.encoding import (
    sign_usable,
    expand_signature_to_digests,
    with_signature,
)
from phonolink.operators.ordering import MAX_GROUP_ROWS
from phonolink.operators.records import (
    as_strings,
    get_attribute_columns,
    filter_without_pushdown,
    require_columns,
    union_owners,
    union_all,
)
from phonolink.operators.skew import (
    PROBE_FRACTION,
    ROWS_PER_TASK,
    join_pairs,
    skew_safe_lookup,
    probe_sample,
)
from phonolink.runtime import materialize, run_concurrently, num_tasks_for_rows


def prefix_columns(df: DataFrame, prefix: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``prefix`` to every column name except the join keys."""
    return df.toDF(
        *[name if name in keys else f"{prefix}_{name}" for name in df.columns]
    )


def pair_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    add_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
    narrow: bool = False,
) -> DataFrame:
    """Inner join two tables on ``keys``, prefixing the other columns with ``a_`` and ``b_``.

    ``add_keys`` derives each side's join keys row by row, so hot key detection only has to run it on a sample.
    For ``narrow``, see ``join_pairs``.
    """
    samples = [add_keys(probe_sample(side)) for side in (left, right)]
    return join_pairs(
        prefix_columns(add_keys(left), "a", keys),
        prefix_columns(add_keys(right), "b", keys),
        keys,
        samples,
        narrow,
    )


def join_small_to_large(
    small_df: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``pair_on``, but first semi-join ``large_df`` to the keys of ``small_df`` to keep small batches cheap."""
    return pair_on(
        small_df,
        skew_safe_lookup(
            large_df, small_df.select(*keys).distinct(), keys, "left_semi"
        ),
        keys,
    )


def join_incremental(
    left: DataFrame, right: DataFrame, keys: Sequence[str], is_new: Column
) -> DataFrame:
    """Like ``pair_on``, but return only the pairs in which at least one row satisfies ``is_new``.

    An extra join key, ``lane``, matches new left rows to all right rows (0) and old left rows to new ones (1).
    """
    left = left.withColumn("lane", F.when(is_new, 0).otherwise(1))
    right = right.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), is_new.cast("int")))
    )
    return pair_on(left, right, [*keys, "lane"]).drop("lane")


def with_fingerprint(
    encoded_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Replace the digest columns with ``fingerprint``, a single compact key derived from all of them."""
    return encoded_df.withColumn("fingerprint", row_fingerprint(attributes)).drop(
        *attributes
    )


def resolve_link_attributes(
    left: DataFrame, right: DataFrame, id_col: str, on: Sequence[str] | None
) -> Sequence[str]:
    """Return ``on``, defaulting to the attributes common to both tables. Raise ``ValueError`` if it is invalid."""
    if on is None:
        on = [
            name
            for name in get_attribute_columns(left, id_col)
            if name in right.columns
        ]
    if not on:
        raise ValueError("link on at least one attribute")
    if id_col in on:
        raise ValueError(
            f"cannot link on {id_col!r}: an ID means something only to its owner"
        )
    require_columns(left, [id_col, *on], "the left table")
    require_columns(right, [id_col, *on], "the right table")
    return on


def _select_id_and_key(
    published_df: DataFrame, id_col: str, on: Sequence[str], keep_decoys: bool = False
) -> DataFrame:
    valid_id_df = as_strings(published_df).filter(
        is_present(id_col) if keep_decoys else has_real_id(id_col)
    )
    return filter_without_pushdown(valid_id_df, is_present(*on)).select(
        cell(id_col).alias("id"), row_fingerprint(on).alias("key")
    )


def link(
    left: DataFrame,
    right: DataFrame,
    id_col: str,
    on: Sequence[str] | None = None,
    keep_decoys: bool = False,
) -> DataFrame:
    """Return ``left_id, right_id`` for each pair of published rows that match on every column in ``on``.

    By default, ``on`` is every attribute common to both tables, and both owners' decoys are removed
    first so that matching a decoy does not mark a real record as linked. Each table is read once.
    """
    on = resolve_link_attributes(left, right, id_col, on)
    keyed_dfs = [
        _select_id_and_key(published_df, id_col, on, keep_decoys)
        for published_df in (left, right)
    ]
    pairs = pair_on(
        *run_concurrently(left.sparkSession, materialize, keyed_dfs), ["key"]
    )
    return pairs.selectExpr("a_id AS left_id", "b_id AS right_id")


def link_in_groups(
    left: DataFrame, right: DataFrame, id_col: str, on: Sequence[str] | None = None
) -> DataFrame:
    """Return the result of ``link`` in a compact form that never exceeds the input size, even with skewed keys.

    Within a ``link_group``, every ``left_id`` is linked to every ``right_id``. Each ID is paired only with the
    other owner's smallest ID, so m and n IDs produce m + n - 1 rows, and recovery finds the same matches.
    """
    on = resolve_link_attributes(left, right, id_col, on)
    return build_grouped_links(
        _select_id_and_key(left, id_col, on), _select_id_and_key(right, id_col, on)
    )


def build_grouped_links(left: DataFrame, right: DataFrame) -> DataFrame:
    """Build the output of ``link_in_groups`` from two tables with an ``id`` and a binary ``key``.

    IDs are shuffled once, by key. Only hot keys, which sampling finds too frequent for one task, need a join.
    """
    ids = materialize(union_owners({"a": left, "b": right}), "zstd")
    n_ids = ids.count()
    n_partitions = max(
        num_tasks_for_rows(ids.sparkSession, n_ids), n_ids // ROWS_PER_TASK + 1
    )
    sample_counts = probe_sample(ids).groupBy("key").count()
    hot_keys = materialize(
        sample_counts.filter(F.col("count") > MAX_GROUP_ROWS * PROBE_FRACTION).select(
            "key"
        )
    )
    min_id_exprs = {
        f"first_{owner}": F.min(F.when(F.col("owner_code") == owner, F.col("id")))
        for owner in "ab"
    }

    def with_min_ids(df: DataFrame) -> DataFrame:
        distinct_df = df.repartition(n_partitions, "key").distinct()
        return distinct_df.withColumns(
            {
                name: expr.over(Window.partitionBy("key"))
                for name, expr in min_id_exprs.items()
            }
        )

    if hot_keys.isEmpty():
        grouped = with_min_ids(ids)
    else:
        hot_rows = skew_safe_lookup(ids, hot_keys, ["key"]).distinct()
        hot_min_ids = hot_rows.groupBy("key").agg(
            *[expr.alias(name) for name, expr in min_id_exprs.items()]
        )
        grouped = with_min_ids(
            skew_safe_lookup(ids, hot_keys, ["key"], "anti")
        ).unionByName(skew_safe_lookup(hot_rows, hot_min_ids, ["key"]))
    return (
        grouped.dropna(subset=list(min_id_exprs))
        .filter("owner_code = 'a' OR id <> first_b")
        .selectExpr(
            "IF(owner_code = 'a', id, first_a) AS left_id",
            "IF(owner_code = 'b', id, first_b) AS right_id",
            "hex(key) AS link_group",
        )
    )


def link_records(
    left: DataFrame, right: DataFrame, on: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Link plaintext records whose phonetic codes match on all of ``on``. Other attributes may be missing."""
    on = resolve_link_attributes(left, right, ID, on)
    pairs = pair_on(
        left, right, ["signature"], lambda records: sign_usable(records, on)
    )
    return pairs.selectExpr(
        "a_row_no", "b_row_no", f"a_{ID} AS left_id", f"b_{ID} AS right_id"
    )


def link_received(
    records: DataFrame,
    received_df: DataFrame,
    on: Sequence[str] = ATTRIBUTES,
    secret: str | None = None,
) -> DataFrame:
    """Link an owner's plaintext records to another owner's published rows, which are compared as is."""
    on = resolve_link_attributes(records, received_df, ID, on)

    def fingerprint_records(df: DataFrame) -> DataFrame:
        encoded_df = expand_signature_to_digests(sign_usable(df, on), on, secret)
        return prefix_columns(with_fingerprint(encoded_df, on), "a", ["fingerprint"])

    def fingerprint_received(df: DataFrame) -> DataFrame:
        return prefix_columns(
            with_fingerprint(df.filter(is_usable(on)), on), "b", ["fingerprint"]
        )

    samples = [
        fingerprint_records(probe_sample(records)),
        fingerprint_received(probe_sample(received_df)),
    ]
    pairs = join_pairs(
        fingerprint_records(records),
        fingerprint_received(received_df),
        ["fingerprint"],
        samples,
    )
    return pairs.selectExpr(
        "a_row_no", "b_row_no", f"a_{ID} AS left_id", f"b_{ID} AS right_id"
    )


def link_standardized(
    left: DataFrame, right: DataFrame, on: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Link records after removing accents, spaces and punctuation. ``is_new`` flags pairs that match only then."""
    standardized_cols = [standardize_text(cell(name)).alias(name) for name in on]

    def add_keys(records: DataFrame) -> DataFrame:
        cleaned = records.filter(has_real_id()).select(
            ROW_NO, phonetic_signature(on).alias("as_typed"), *standardized_cols
        )
        return with_signature(filter_without_pushdown(cleaned, is_present(*on)), on)

    pairs = pair_on(left, right, ["signature"], add_keys)
    return pairs.selectExpr(
        "a_row_no", "b_row_no", "a_as_typed <> b_as_typed AS is_new"
    )


def link_swapped(
    left: DataFrame,
    right: DataFrame,
    swappable: Sequence[str] = NAME_ATTRIBUTES,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Link records that match on all attributes, allowing the ``swappable`` ones to appear in any order.

    Sorting those codes gives every permutation the same join key, so a single join finds each pair once.
    """
    sorted_codes = F.sort_array(
        F.array(*[codes_at([attributes.index(name)]) for name in swappable])
    )
    fixed_codes = [
        codes_at([position])
        for position, name in enumerate(attributes)
        if name not in swappable
    ]

    def add_keys(records: DataFrame) -> DataFrame:
        return sign_usable(records, attributes).select(
            ROW_NO,
            "signature",
            F.concat_ws("", sorted_codes, *fixed_codes).alias("key"),
        )

    pairs = pair_on(left, right, ["key"], add_keys)
    return pairs.selectExpr(
        "a_row_no", "b_row_no", "a_signature <> b_signature AS is_swapped"
    )


def union_signed_rows(
    left: DataFrame, right: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return ``owner_code`` (``a`` for left, ``b`` for right), row number and signature for each usable record."""
    return sign_usable(union_owners({"a": left, "b": right}), attributes).select(
        "owner_code", ROW_NO, "signature"
    )


def group_by_signature(signed_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``union_signed_rows`` to each owner's row count and minimum row number per signature.

    Duplicate records collapse to a single row for all downstream steps.
    """
    return signed_df.groupBy("signature").agg(
        F.expr("count_if(owner_code = 'a') AS n_a"),
        F.expr("count_if(owner_code = 'b') AS n_b"),
        F.expr(f"min(IF(owner_code = 'a', {ROW_NO}, NULL)) AS a_row_no"),
        F.expr(f"min(IF(owner_code = 'b', {ROW_NO}, NULL)) AS b_row_no"),
    )


def link_in_passes(
    left: DataFrame,
    right: DataFrame,
    passes: Sequence[Sequence[str]],
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Run multi-pass one-to-one linkage: a key matches if each owner has exactly one unlinked row with it."""
    if not passes or not all(passes):
        raise ValueError("give at least one pass, and at least one attribute for each")
    unlinked = materialize(
        group_by_signature(union_signed_rows(left, right, attributes))
    )
    is_one_to_one = (F.col("n_a") == 1) & (F.col("n_b") == 1)
    links_per_pass = []
    for pass_no, on in enumerate(passes, start=1):
        if set(on) == set(attributes):
            links = unlinked.filter(is_one_to_one)
            unlinked = unlinked.filter(~is_one_to_one)
        else:
            keyed_df = unlinked.withColumn("key", codes_at(map(attributes.index, on)))
            totals = [F.sum(name).alias(name) for name in ("n_a", "n_b")]
            min_row_nos = [F.min(name).alias(name) for name in ("a_row_no", "b_row_no")]
            links = materialize(
                keyed_df.groupBy("key").agg(*totals, *min_row_nos).filter(is_one_to_one)
            )
            unlinked = skew_safe_lookup(
                keyed_df, links.select("key"), ["key"], "left_anti"
            )
        links_per_pass.append(
            links.select("a_row_no", "b_row_no", F.lit(pass_no).alias("pass_no"))
        )
    return union_all(links_per_pass)


def link_three_owners(
    first_df: DataFrame,
    second_df: DataFrame,
    published_df: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return the digest combinations common to two plaintext tables and a published one, with per-table row counts."""
    shared_signatures = group_by_signature(
        union_signed_rows(first_df, second_df, attributes)
    ).filter("n_a > 0 AND n_b > 0")
    with_codes = shared_signatures.select(
        F.col("signature").alias("codes"), "signature", "n_a", "n_b"
    )
    shared_fingerprints = with_fingerprint(
        expand_signature_to_digests(with_codes, attributes), attributes
    )
    published_fingerprints = with_fingerprint(
        published_df.filter(is_usable(attributes)), attributes
    )
    matched_df = shared_fingerprints.join(
        published_fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n_c")),
        "fingerprint",
    )
    return expand_signature_to_digests(
        matched_df.selectExpr("codes AS signature", "n_a", "n_b", "n_c"), attributes
    )

"""Linkage size and skew statistics, computed from join key frequencies without materializing record pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, is_usable
from phonolink.functions.phonetic import MISSING_CODE, codes_at, phonetic_signature
from phonolink.functions.text import ascii_upper
from phonolink.model import ATTRIBUTES
from phonolink.operators.encoding import sign_usable, with_signature
from phonolink.operators.key_counts import compute_key_overlaps, mask_label
from phonolink.operators.linking import group_by_signature, union_signed_rows
from phonolink.operators.records import union_owners
from phonolink.operators.skew import join_pairs, skew_safe_lookup
from phonolink.runtime import materialize


def link_size_forecast(
    left: DataFrame, right: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the exact number of keys, pairs and linked rows for each subset of link attributes."""
    return compute_key_overlaps(
        group_by_signature(union_signed_rows(left, right, attributes)), len(attributes)
    ).select(
        mask_label("mask", attributes).alias("link_on"),
        "n_keys",
        F.col("n_pairs").cast("long"),
        "n_a_linked",
        "n_b_linked",
    )


def heaviest_link_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    top: int,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return the ``top`` join keys by pair count when linking on ``on``, with their share of all pairs."""
    signatures_df = with_signature(
        union_owners({"a": left, "b": right}).filter(is_usable(attributes)), on
    )
    key_counts = (
        group_by_signature(signatures_df)
        .selectExpr("signature", "n_a", "n_b", "n_a * n_b AS n_pairs")
        .filter("n_pairs > 0")
    )
    sort_order = [F.desc("n_pairs"), "signature"]
    total_df = key_counts.agg(F.sum("n_pairs").alias("all_pairs"))
    # The unpartitioned window only processes the top keys and the single total row.
    top_keys = (
        key_counts.orderBy(*sort_order)
        .limit(top)
        .unionByName(total_df, allowMissingColumns=True)
    )
    rank_window = Window.orderBy(*sort_order)
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return top_keys.select(
        F.row_number().over(rank_window).alias("key_rank"),
        *[codes_at([position]).alias(name) for position, name in enumerate(on)],
        "n_a",
        "n_b",
        "n_pairs",
        (F.col("n_pairs") / F.max("all_pairs").over(unbounded_window)).alias(
            "pair_share"
        ),
    ).filter(F.col("n_pairs").isNotNull())


def link_multiplicity(
    left: DataFrame, right: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Count keys and pairs for each combination of left (``n_a``) and right (``n_b``) rows per key."""
    return (
        group_by_signature(union_signed_rows(left, right, attributes))
        .groupBy("n_a", "n_b")
        .agg(F.count("*").alias("n_keys"))
        .withColumn("n_pairs", F.expr("n_keys * n_a * n_b"))
    )


def link_rate_by_group(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return the share of all left rows that link, grouped by the codes of ``by``, with subtotals labeled ``all``."""
    left_signatures = with_signature(
        left.withColumn("usable", is_usable(attributes)), attributes
    )
    indicators_df = left_signatures.selectExpr(
        "signature", "1 AS n_rows", "int(usable) AS n_usable", "0 AS n_partners"
    ).union(sign_usable(right, attributes).selectExpr("signature", "0", "0", "1"))
    signature_counts = indicators_df.groupBy("signature").agg(
        *[F.sum(name).alias(name) for name in indicators_df.columns[1:]]
    )
    group_cols = [
        F.replace(
            codes_at([attributes.index(name)]), F.lit(MISSING_CODE), F.lit("missing")
        ).alias(name)
        for name in by
    ]
    count_cols = ["n_rows", "n_usable", "n_linked"]
    return (
        signature_counts.filter("n_rows > 0")
        .select(
            *group_cols,
            "n_rows",
            "n_usable",
            F.expr("IF(n_partners > 0, n_usable, 0) AS n_linked"),
        )
        .cube(*map(cell, by))
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .fillna("all")
        .withColumn("link_rate", F.col("n_linked") / F.col("n_rows"))
    )


def phonetic_gain(
    left: DataFrame, right: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Count exact signature matches, grouped by the attributes whose spellings differ (``differing``).

    Rows with identical spellings are aggregated before pairing. Distinct spellings are joined only for signatures
    where one owner has few of them; skewed signatures use inclusion-exclusion so that the cost stays linear.
    """
    width = len(attributes)
    spellings = materialize(
        union_owners({"a": left, "b": right})
        .filter(is_usable(attributes))
        .groupBy(
            phonetic_signature(attributes).alias("signature"),
            F.array(*[ascii_upper(cell(name)) for name in attributes]).alias(
                "spelling"
            ),
        )
        .agg(
            F.expr("count_if(owner_code = 'a') AS n_a"),
            F.expr("count_if(owner_code = 'b') AS n_b"),
        )
    )
    skewed_signatures = materialize(
        spellings.groupBy("signature")
        .agg(F.expr("least(count_if(n_a > 0), count_if(n_b > 0)) AS fewer"))
        .filter(F.col("fewer") > 1 << width)
    )
    if skewed_signatures.isEmpty():
        partner_counts = _count_partners_by_join(spellings, width)
    else:
        partner_counts = _count_partners_by_join(
            skew_safe_lookup(spellings, skewed_signatures, ["signature"], "left_anti"),
            width,
        ).union(
            _count_partners_by_inclusion_exclusion(
                skew_safe_lookup(
                    spellings, skewed_signatures, ["signature"], "left_semi"
                ),
                width,
            )
        )
    agreement_patterns = (
        partner_counts.groupBy("spelling", "n_a", "equal")
        .agg(F.sum("n_b").alias("n_b"))
        .filter("n_b > 0")
        .groupBy("equal")
        .agg(
            F.sum(F.col("n_a") * F.col("n_b")).alias("n_pairs"),
            F.sum("n_a").alias("n_a_rows"),
        )
    )
    differing = F.nullif(mask_label("~equal", attributes), F.lit(""))
    return agreement_patterns.select(
        F.coalesce(differing, F.lit("none")).alias("differing"),
        "n_pairs",
        "n_a_rows",
        (F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy())).alias(
            "pair_share"
        ),
    )


def _count_partners_by_join(spellings: DataFrame, width: int) -> DataFrame:
    """Join left and right spellings on signature; return each pair's ``equal`` attribute bitmask and row counts."""
    right_spellings = spellings.filter("n_b > 0").selectExpr(
        "signature", "spelling AS other", "n_b"
    )
    pairs = join_pairs(
        spellings.filter("n_a > 0").drop("n_b"), right_spellings, ["signature"]
    )
    equal_mask_sql = " + ".join(
        f"IF(spelling[{position}] = other[{position}], {1 << position}, 0)"
        for position in range(width)
    )
    return pairs.selectExpr("spelling", "n_a", f"{equal_mask_sql} AS equal", "n_b")


def _count_partners_by_inclusion_exclusion(
    spellings: DataFrame, width: int
) -> DataFrame:
    """Return signed inclusion-exclusion terms that sum to the same counts as ``_count_partners_by_join``.

    The number of partners equal on exactly a mask is derived from those equal on at least each of its supersets.
    """
    masks_sql = f"sequence(0, {(1 << width) - 1})"
    masked_spellings = spellings.selectExpr(
        "*", f"explode({masks_sql}) AS at_least"
    ).withColumn(
        "kept",
        F.expr(
            "transform(spelling, (value, position) -> IF(bit_get(at_least, position) = 1, value, ''))"
        ),
    )
    right_counts = (
        masked_spellings.filter("n_b > 0")
        .groupBy("signature", "kept")
        .agg(F.sum("n_b").alias("n_b"))
    )
    return (
        skew_safe_lookup(
            masked_spellings.filter("n_a > 0").drop("n_b"),
            right_counts,
            ["signature", "kept"],
        )
        .selectExpr(
            "*",
            f"explode(filter({masks_sql}, mask -> mask & at_least = mask)) AS equal",
        )
        .selectExpr(
            "spelling",
            "n_a",
            "equal",
            "IF(bit_count(at_least - equal) % 2 = 0, n_b, -n_b) AS n_b",
        )
    )

"""Data profiling before linkage: missing values, code collisions, duplicate IDs and duplicate records."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, is_present
from phonolink.functions.phonetic import phonetic_code, phonetic_signature
from phonolink.functions.text import ascii_upper
from phonolink.model import ATTRIBUTES, ID, ROW_NO
from phonolink.operators.encoding import sign_usable
from phonolink.operators.records import unpivot_attributes, union_owners
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import create_local_table


def profile_attributes(
    owner_dfs: Mapping[str, DataFrame], attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Profile each owner's attributes for completeness, and for selectivity before and after phonetic encoding."""
    group_cols = ["owner_code", "attribute"]
    records = union_owners(owner_dfs)
    value_counts = (
        unpivot_attributes(records, attributes, keep=["owner_code"])
        .groupBy(*group_cols, "value")
        .count()
    )
    code_counts = value_counts.groupBy(
        *group_cols, F.when(is_present("value"), phonetic_code("value")).alias("code")
    ).agg(F.sum("count").alias("n"), F.count("*").alias("n_values"))
    placeholder_rows = create_local_table(
        records.sparkSession,
        [(owner, name, None, 0, 0) for owner, name in product(owner_dfs, attributes)],
        "owner_code string, attribute string, code string, n long, n_values long",
    )
    not_null_filter = "FILTER (WHERE code IS NOT NULL)"
    totals = (
        code_counts.union(placeholder_rows)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n) FILTER (WHERE code IS NULL) AS n_missing"),
            F.expr(f"coalesce(sum(n) {not_null_filter}, 0) AS n_present"),
            F.expr(f"coalesce(sum(n_values) {not_null_filter}, 0) AS n_values"),
            F.expr("count(code) AS n_codes"),
            F.expr(f"min(struct(-n, code, n)) {not_null_filter} AS top"),
            F.expr(f"sum(n * log2(n)) {not_null_filter} AS weighted_bits"),
        )
    )
    return totals.selectExpr(
        *totals.columns[:-2],
        "top.code AS top_code",
        "try_divide(top.n, n_present) AS top_share",
        "IF(n_codes = 1, 0, log2(n_present) - try_divide(weighted_bits, n_present)) AS entropy_bits",
    )


def audit_record_ids(
    owner_dfs: Mapping[str, DataFrame], attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Find each owner's duplicate IDs and classify them as exact ``copies``, spelling ``variants`` or a ``conflict``.

    Recovery joins on the ID, so a link to one of these rows releases all of them.
    """
    key_cols = ["owner_code", ID]
    records = union_owners(owner_dfs).filter(is_present(ID))
    spelling_counts = (
        records.fillna("").groupBy(*key_cols, *map(cell, attributes)).count()
    )
    return (
        spelling_counts.groupBy(*key_cols, phonetic_signature(attributes))
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_spellings"))
        .groupBy(*key_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_spellings").alias("n_spellings"),
            F.count("*").alias("n_keys"),
        )
        .filter("n_rows > 1")
        .withColumn(
            "finding",
            F.expr(
                "IF(n_spellings = 1, 'copies', IF(n_keys = 1, 'variants', 'conflict'))"
            ),
        )
    )


def code_collisions(
    records: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the phonetic codes shared by multiple spellings, each with its most frequent spelling."""
    spelling_counts = (
        unpivot_attributes(records, attributes)
        .filter(is_present("value"))
        .groupBy("attribute", "value")
        .count()
        .groupBy("attribute", ascii_upper(F.col("value")).alias("spelling"))
        .agg(F.sum("count").alias("n"))
    )
    return (
        spelling_counts.groupBy("attribute", phonetic_code("spelling").alias("code"))
        .agg(
            F.sum("n").alias("n_cells"),
            F.count("*").alias("n_spellings"),
            F.expr("min(struct(-n, spelling, n)) AS top"),
        )
        .filter(F.col("n_spellings") > 1)
        .selectExpr(
            "attribute",
            "code",
            "n_cells",
            "n_spellings",
            "top.spelling AS top_spelling",
            "top.n AS n_top",
        )
    )


def find_duplicate_records(
    records: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return usable records that share a signature, with their group's first row number, size and distinct ID count."""
    signed_df = sign_usable(records, attributes).select(ROW_NO, ID, "signature")
    group_stats = signed_df.groupBy("signature").agg(
        F.min(ROW_NO).alias("keep_row_no"),
        F.count("*").alias("group_size"),
        F.count_distinct(ID).alias("n_ids"),
    )
    return skew_safe_lookup(
        signed_df, group_stats.filter(F.col("group_size") > 1), ["signature"]
    ).drop("signature")

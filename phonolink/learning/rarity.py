"""Unsupervised link scoring by the inverse document frequency (IDF) of shared codes (Winkler, 1989)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonolink.functions.cells import has_real_id, is_present
from phonolink.functions.phonetic import codes_at
from phonolink.model import ATTRIBUTES, ROW_NO
from phonolink.operators.encoding import phonetic_codes, with_signature
from phonolink.operators.records import unpivot_attributes
from phonolink.operators.skew import MAX_HASHED_ROWS, skew_safe_lookup
from phonolink.operators.tolerant import find_agreeing_pairs, leave_one_out_keys
from phonolink.runtime import materialize


def compute_code_idf(
    records_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return ``attribute, code, bits``, where ``bits`` is -log2 of the code's share of the attribute's non-missing values."""
    codes_df = unpivot_attributes(
        phonetic_codes(records_df, attributes), attributes
    ).filter(is_present("value"))
    # Each window partition has one row per distinct code, regardless of the number of records.
    frequency = F.col("count") / F.sum("count").over(Window.partitionBy("attribute"))
    counts_df = codes_df.groupBy("attribute", F.col("value").alias("code")).count()
    return counts_df.select("attribute", "code", (-F.log2(frequency)).alias("bits"))


def score_links_by_idf(
    left_df: DataFrame, right_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return pairs that disagree on at most one attribute, with ``evidence_bits``, the total IDF of their shared codes.

    Two John Smiths in the largest city may agree on as many attributes as two Zofia Tymczaks in a
    village, but that is much weaker evidence of a match.

    IDF weights are looked up in the tasks that generate the pairs to avoid an extra shuffle.
    """
    left_df = left_df.filter(has_real_id())
    right_df = right_df.filter(has_real_id())
    idf_df = materialize(compute_code_idf(left_df.unionByName(right_df), attributes))
    idf_cols = [f"bits_{position}" for position in range(len(attributes))]
    signatures_df = with_signature(left_df, attributes).select("signature", ROW_NO)
    # Shared codes are identical on both sides, so only the left side needs to carry its codes through the join.
    join_inputs = signatures_df.withColumn(
        "codes", F.col("signature")
    ), right_df.withColumn("codes", F.lit(""))
    pairs_df = find_agreeing_pairs(
        *join_inputs, leave_one_out_keys(attributes), attributes, keep=["codes"]
    )
    n_codes = dict(idf_df.groupBy("attribute").count().collect())
    for position, name in enumerate(attributes):
        lookup_df = (
            idf_df.filter(F.col("attribute") == name)
            .drop("attribute")
            .toDF("code", idf_cols[position])
        )
        if n_codes.get(name, 0) <= MAX_HASHED_ROWS:
            lookup_df = F.broadcast(lookup_df)
        pairs_df = skew_safe_lookup(
            pairs_df.withColumn("code", codes_at([position], "a_codes")),
            lookup_df,
            ["code"],
            "left",
        ).drop("code")
    evidence_sql = " + ".join(
        f"IF(bit_get(agreement, {position}) = 1, {name}, 0)"
        for position, name in enumerate(idf_cols)
    )
    return pairs_df.selectExpr(
        "a_row_no",
        "b_row_no",
        "bit_count(agreement) AS n_agree",
        f"{evidence_sql} AS evidence_bits",
    )

"""Bloom filter pre-filtering that keeps rows with no possible match out of a join's shuffle."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import cell
from phonolink.operators.skew import key_hash

KEYS_PER_WORD = 4

# Caps the broadcast size. Exceeding the filter's capacity only raises its false positive rate.
MAX_WORDS = 1 << 20


class BloomFilterSplit(NamedTuple):
    """Rows whose key may exist in another table (``possible``) and rows whose key definitely does not (``absent``)."""

    possible: DataFrame
    absent: DataFrame


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> BloomFilterSplit:
    """Split ``probe_df``, without shuffling it, using a Bloom filter of the keys in ``build_df``. Key types must match."""
    n_words = min(build_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )

    def with_word_index(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", key_hash(keys)).withColumn(
            "_word", F.pmod("_hash", F.lit(n_words))
        )

    bloom_filter = (
        with_word_index(build_df)
        .groupBy("_word")
        .agg(F.expr(f"bit_or({bitmask_sql}) AS _bits"))
    )
    joined_df = with_word_index(probe_df).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_contain = F.expr(f"(~_bits & ({bitmask_sql})) <=> 0")
    return BloomFilterSplit(
        *[
            joined_df.filter(condition).select(*map(cell, probe_df.columns))
            for condition in (might_contain, ~might_contain)
        ]
    )

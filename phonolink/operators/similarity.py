"""Fuzzy matching of records by spelling, which finds duplicates that phonetic codes miss.

Similarity is the Jaccard index of two texts' trigram sets. MinHash LSH (Broder, 1997) generates
candidate pairs, a bitmap filter prunes most false positives without dropping true matches, and the
remaining pairs are scored exactly.
"""

import math
from collections.abc import Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, is_usable
from phonolink.functions.phonetic import phonetic_signature
from phonolink.functions.text import ascii_upper
from phonolink.model import ATTRIBUTES, ROW_NO
from phonolink.operators import kernels
from phonolink.operators.linking import prefix_columns
from phonolink.operators.screening import split_by_bloom_filter
from phonolink.operators.skew import (
    PROBE_FRACTION,
    ROWS_PER_TASK,
    join_pairs,
    skew_safe_lookup,
    probe_sample,
)
from phonolink.runtime import (
    materialize,
    release_materialized,
    get_shuffle_partitions,
    num_tasks_for_limit,
)

# False negative probability for a pair exactly at the threshold. It drops quickly above the threshold.
MISS_CHANCE = 0.02

# Hashes per band. Add one for every fivefold growth beyond a million texts to keep random collisions per text low.
BAND_LENGTH = 4

# Oversized buckets are split into chunks of about this many texts, and every pair of chunks is compared in some task.
CHUNK_TEXTS = 10_000

# Bytes of sketch data that one task processes when generating pairs.
BYTES_PER_TASK = 32 << 20


def _trigrams(text_col: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text_col, F.lit("(?s)(?=(...))."), 1))


def _find_large_buckets(texts: DataFrame, lsh_params: dict[str, int]) -> pd.Series:
    """Estimate from a sample the chunk count of each bucket that needs more than two chunks."""
    buckets = probe_sample(texts).mapInArrow(
        partial(kernels.list_buckets, **lsh_params), "bucket long"
    )
    chunk_counts = buckets.groupBy("bucket").agg(
        F.ceil(F.count("*") / (PROBE_FRACTION * CHUNK_TEXTS)).alias("n_chunks")
    )
    return pd.Series(dict(chunk_counts.where("n_chunks > 2").collect()), dtype="int64")


def find_candidate_text_pairs(
    texts: DataFrame, threshold: float, band_length: int = BAND_LENGTH
) -> DataFrame:
    """Return text pairs that share an LSH bucket and pass the bitmap filter.

    ``sizes`` is the sum of the two trigram set sizes. Each text's sketch is shuffled once per band, and
    pairs are filtered within their bucket's task before any further shuffle.
    """
    spark = texts.sparkSession
    n_bands = math.ceil(math.log(MISS_CHANCE) / math.log(1 - threshold**band_length))
    lsh_params = {"n_bands": n_bands, "band_length": band_length}
    n_texts, n_long = texts.agg(
        F.count("*"), F.count_if(F.length("text") > kernels.LONG_TEXT_THRESHOLD)
    ).first()
    n_bytes = n_bands * (
        n_texts * kernels.BUCKET_MEMBER_DTYPE.itemsize
        + n_long * kernels.WIDE_BITMAP_BYTES
    )
    n_tasks = num_tasks_for_limit(spark, n_bytes, BYTES_PER_TASK)
    sketch_fn = partial(
        kernels.sketch_texts,
        **lsh_params,
        n_chunks=_find_large_buckets(texts, lsh_params),
        tasks=n_tasks,
    )
    return (
        texts.repartition(num_tasks_for_limit(spark, n_texts, ROWS_PER_TASK), "text_id")
        .mapInArrow(sketch_fn, "task int, members binary, wide_maps binary")
        .repartitionById(n_tasks, "task")
        .mapInArrow(
            partial(kernels.pair_members, threshold=threshold),
            "a_text_id long, b_text_id long, sizes int",
        )
        .distinct()
    )


def _prefilter_paired_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts that appear in any pair, plus a few Bloom filter false positives."""
    return split_by_bloom_filter(
        texts,
        pairs.selectExpr("explode(array(a_text_id, b_text_id)) AS text_id"),
        ["text_id"],
    ).possible


def find_similar_texts(
    texts: DataFrame, threshold: float, band_length: int = BAND_LENGTH
) -> DataFrame:
    """Return nearly all pairs of distinct texts with ``similarity`` at or above the threshold.

    Pairs are ordered so that ``a_text_id < b_text_id``. The number of bands is derived from ``MISS_CHANCE``.
    Whether a pair is found depends only on its two texts.
    """
    texts = texts.selectExpr("bigint(text_id) AS text_id", "text")
    candidates = candidate_ids = materialize(
        find_candidate_text_pairs(texts, threshold, band_length)
    )
    paired_texts = _prefilter_paired_texts(candidate_ids, texts)
    for side in "ab":
        candidates = skew_safe_lookup(
            candidates, prefix_columns(paired_texts, side), [f"{side}_text_id"]
        )
    # Scoring costs far more than the data size suggests, so repartition to a fixed number of tasks.
    candidates = candidates.repartition(
        get_shuffle_partitions(texts.sparkSession), "a_text_id", "b_text_id"
    )
    intersection_size = F.size(
        F.array_intersect(_trigrams("a_text"), _trigrams("b_text"))
    )
    scored = materialize(
        candidates.select(
            "a_text_id", "b_text_id", "sizes", intersection_size.alias("shared")
        )
    )
    release_materialized(candidate_ids)
    return scored.selectExpr(
        "a_text_id", "b_text_id", "shared / (sizes - shared) AS similarity"
    ).where(F.col("similarity") >= threshold)


def find_similar_records(
    records: DataFrame,
    threshold: float,
    attributes: Sequence[str] = ATTRIBUTES,
    band_length: int = BAND_LENGTH,
) -> DataFrame:
    """Return pairs of usable records whose concatenated attributes meet the similarity threshold.

    ``same_codes`` flags pairs whose phonetic codes also match. Identical texts are deduplicated before the
    search and always reported. Fewer than 2% of the other pairs are missed.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    if len(attributes) < 2:
        raise ValueError(
            "compare at least two attributes, so that every text has a trigram"
        )
    rows = records.where(is_usable(attributes)).select(
        ROW_NO,
        ascii_upper(F.concat_ws(" ", *map(cell, attributes))).alias("text"),
        phonetic_signature(attributes).alias("signature"),
    )
    texts = materialize(
        rows.groupBy("text").agg(
            F.min(ROW_NO).alias("text_id"), F.count("*").alias("n_rows")
        )
    )
    exact_duplicates = texts.where("n_rows > 1").selectExpr(
        "text_id", "text_id", "1.0D"
    )
    pairs = find_similar_texts(texts, threshold, band_length).union(exact_duplicates)

    paired_texts = materialize(
        _prefilter_paired_texts(pairs, texts.select("text", "text_id"))
    )
    paired_rows = materialize(
        skew_safe_lookup(
            split_by_bloom_filter(rows, paired_texts, ["text"]).possible,
            paired_texts,
            ["text"],
        ).drop("text")
    )
    release_materialized(paired_texts)
    for side in "ab":
        pairs = join_pairs(
            pairs, prefix_columns(paired_rows, side), [f"{side}_text_id"]
        )
    return pairs.where("a_text_id <> b_text_id OR a_row_no < b_row_no").selectExpr(
        "least(a_row_no, b_row_no) AS row_no_1",
        "greatest(a_row_no, b_row_no) AS row_no_2",
        "similarity",
        "a_signature = b_signature AS same_codes",
    )

"""Pack documents into training sequences in Hilbert curve order, so that similar documents are adjacent."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonolink.llm.batches import (
    to_binary_array,
    chunk_by_size,
    sizes_to_offsets,
    from_binary_array,
    map_texts,
    offsets_to_segment_ids,
)
from phonolink.llm.corpus import select_id_and_text
from phonolink.llm.tokens import (
    EOS_TOKEN_ID,
    TOKEN_SLICE_BYTES,
    DocumentEncoder,
    split_at_multiples,
)
from phonolink.llm.words import mix64
from phonolink.runtime import create_local_table, materialize, get_shuffle_partitions

_HASH_BUCKETS = 1024

# The sort key must be exact as a double. Its low bits are a salt that spreads out a skewed cell, e.g. many duplicates.
_CURVE_BITS = 36
_SPREAD_BITS = 17

_TOKENS_PER_BATCH = 1 << 20
_TOKENS_PER_RANGE_SAMPLE = 512
_SEGMENTS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long, ids binary"


def pack_along_curve(
    docs: DataFrame,
    vocabulary: str | None = None,
    sequence_length: int = 2048,
    eos_token_id: int = EOS_TOKEN_ID,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Concatenate all documents in space-filling curve order and split the token stream into sequences.

    Each document's hashed token counts are projected to a few ``dimensions``, and the Hilbert index of that
    point is its ``curve_key``. Only the last sequence can be partially filled. The layout does not depend on how the
    input is partitioned. Documents are tokenized once and shuffled once.

    Returns one row per segment, in stream order: ``doc_id``, the segment's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` (contiguous from 0) and ``offset`` in that sequence,
    ``curve_key``, and the token ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text is encoded as just the EOS token. Every row is packed, including those with a null or
    duplicate ``doc_id``. Ties on ``curve_key`` are broken by a hash of ``doc_id``. Empty input yields no segments.
    """
    if sequence_length < 1 or not 1 <= dimensions <= _CURVE_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions from 1 to {_CURVE_BITS}"
        )
    encoder = DocumentEncoder(docs.sparkSession, vocabulary, eos_token_id)
    projection = np.random.default_rng(seed).standard_normal(
        (_HASH_BUCKETS, dimensions)
    )
    bits = _CURVE_BITS // dimensions
    dtype = encoder.dtype

    def encode(texts: pa.Array) -> dict:
        token_ids, offsets = encoder.encode(texts)
        coords = (
            (_project_documents(token_ids, offsets, projection) * ((1 << bits) - 1))
            .round()
            .astype(np.int64)
        )
        return {
            "ids": to_binary_array(token_ids, offsets),
            "doc_tokens": np.diff(offsets),
            "curve_key": hilbert_keys(coords, bits),
        }

    encoded_docs = map_texts(
        select_id_and_text(docs),
        encode,
        "ids binary, doc_tokens long, curve_key long",
        TOKEN_SLICE_BYTES,
    )
    sort_key = F.shiftleft("curve_key", _SPREAD_BITS) + F.pmod(
        F.xxhash64("doc_id"), F.lit(1 << _SPREAD_BITS)
    )
    sorted_docs = _sort_with_global_offsets(
        materialize(
            encoded_docs.withColumn("sort_key", sort_key.cast("double")), "zstd"
        )
    )
    return sorted_docs.mapInArrow(
        lambda batches: _cut(batches, dtype, sequence_length), _SEGMENTS_SCHEMA
    )


def _project_documents(
    token_ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Map each document into the unit cube by projecting the normalized square roots of its hashed token counts."""
    buckets = (
        mix64(np.arange(int(token_ids.max()) + 1, dtype=np.uint64)) % _HASH_BUCKETS
    ).astype(np.int16)
    flat_indices = offsets_to_segment_ids(offsets) * _HASH_BUCKETS + buckets[token_ids]
    vectors = np.sqrt(
        np.bincount(flat_indices, minlength=(len(offsets) - 1) * _HASH_BUCKETS)
    ).reshape(-1, _HASH_BUCKETS)
    # The projection of a unit vector is roughly standard normal, and this logistic function makes it roughly uniform.
    return 1 / (
        1 + np.exp(-1.7 * (vectors @ projection) / np.sqrt(np.diff(offsets))[:, None])
    )


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = list(coords.T.copy())
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _sort_with_global_offsets(encoded_docs: DataFrame) -> DataFrame:
    """Range-partition and sort the documents, adding the global offset of each one's first token as ``position``.

    Range boundaries and token totals are precomputed from two narrow columns, so a retried task gets the
    same rows and positions. Long documents cluster on the curve, so each document is weighted by its
    length when choosing the boundaries.
    """
    spark = encoded_docs.sparkSession
    ranges = sorted(
        encoded_docs.selectExpr(
            "sort_key",
            f"explode(sequence(doc_tokens, 1L, -{_TOKENS_PER_RANGE_SAMPLE}L)) AS n_left",
        )
        .repartitionByRange(get_shuffle_partitions(spark), "sort_key")
        .groupBy(F.spark_partition_id().alias("range"))
        .agg(
            F.min("sort_key").alias("lowest"),
            F.expr(f"sum(least(n_left, {_TOKENS_PER_RANGE_SAMPLE})) AS n_tokens"),
        )
        .drop("range")
        .collect()
    )
    # The first bucket is below every key. It keeps the splits valid when there are fewer than two ranges.
    splits = [-np.inf, *([row.lowest for row in ranges] or [0.0]), np.inf]
    range_starts = enumerate(accumulate((row.n_tokens for row in ranges), initial=0))
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("sort_key", "doc_id", "ids")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        Bucketizer(splits=splits, inputCol="sort_key", outputCol="range")
        .transform(encoded_docs)
        .withColumn("range", F.col("range").cast("int") - 1)
        .join(
            F.broadcast(
                create_local_table(spark, range_starts, "range int, range_start long")
            ),
            "range",
        )
        .repartitionById(max(len(ranges), 1), "range")
        .withColumn(
            "position",
            F.col("range_start")
            + F.sum("doc_tokens").over(cumulative_window)
            - F.col("doc_tokens"),
        )
        .select("doc_id", "ids", "doc_tokens", "curve_key", "position")
    )


def _cut(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, sequence_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_by_size(
            batch["doc_tokens"].to_numpy(), _TOKENS_PER_BATCH
        ):
            docs = batch[row_slice]
            positions = docs["position"].to_numpy()
            sizes = docs["doc_tokens"].to_numpy()
            doc_indices, starts, lengths = split_at_multiples(
                positions, sizes, sequence_length
            )
            sequence_ids, offsets = np.divmod(
                positions[doc_indices] + starts, sequence_length
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": sizes[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                    "curve_key": docs["curve_key"].take(doc_indices),
                    "ids": to_binary_array(
                        from_binary_array(docs["ids"], dtype)[0].astype("<u4"),
                        sizes_to_offsets(lengths),
                    ),
                }
            )

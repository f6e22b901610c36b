"""Build training-ready token files by best-fit packing documents into token ID matrices with segment boundaries."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.llm.batches import (
    to_binary_array,
    to_list_array,
    chunk_by_size,
    sizes_to_offsets,
    from_binary_array,
    spans,
    iter_text_slices,
)
from phonolink.llm.corpus import select_id_and_text
from phonolink.llm.tokens import (
    EOS_TOKEN_ID,
    TOKEN_SLICE_BYTES,
    DocumentEncoder,
    split_at_multiples,
)
from phonolink.sources.files import literal_path

# Tokens per shard, which a task holds in memory and packs at once. A few thousand documents need almost no padding.
SHARD_TOKENS = 1 << 24

_TOKENS_PER_BATCH = 1 << 19
_SEGMENTS_SCHEMA = "doc_id long, start long, length long, ids binary"
_SEQUENCES_SCHEMA = (
    "sequence_id long, id_bytes int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, starts array<long>"
)


class _SequenceSpec(NamedTuple):
    sequence_length: int
    dtype: np.dtype
    pad_id: int


def pack_best_fit(
    docs: DataFrame,
    vocabulary: str | None = None,
    sequence_length: int = 2048,
    end_id: int = EOS_TOKEN_ID,
    pad_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack documents into sequences by best-fit decreasing (Ding et al., 2024), splitting only those that don't fit.

    A document longer than a sequence is split into full-length segments and a remainder, so no tokens are dropped.
    Segments are hash-partitioned, which also randomizes their order, and packed in shards of about ``shard_tokens``.

    Returns one row per sequence. ``input_ids`` and ``position_ids`` hold ``sequence_length`` little-endian unsigned
    integers of ``id_bytes`` each, so either column can be read as a matrix; see ``as_matrix``. Positions restart at
    every segment and are 0 for padding. ``cu_seqlens`` holds 0 followed by each segment's end offset. ``doc_ids`` and
    ``starts`` give each segment's source document and offset. ``sequence_id`` is unique but not consecutive.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including those with null or duplicate IDs.
    Segments of equal length are packed in hash order. An empty input produces no sequences.
    """
    if sequence_length < 1 or shard_tokens < 1:
        raise ValueError("sequence_length and shard_tokens must be positive")
    encoder = DocumentEncoder(
        docs.sparkSession,
        vocabulary,
        end_id,
        largest_id=max(pad_id, sequence_length - 1),
    )
    spec = _SequenceSpec(sequence_length, encoder.dtype, pad_id)
    return (
        select_id_and_text(docs)
        .mapInArrow(
            lambda batches: _tokenize_to_segments(batches, encoder, sequence_length),
            _SEGMENTS_SCHEMA,
        )
        .withColumn(
            "ticket", F.xxhash64("doc_id", "start", "ids", F.spark_partition_id())
        )
        .repartition("ticket")
        .sortWithinPartitions("ticket")
        .mapInArrow(
            lambda batches: _pack_sequences(batches, spec, shard_tokens),
            _SEQUENCES_SCHEMA,
        )
    )


def write_token_files(docs: DataFrame, path: str, **pack_options) -> DataFrame:
    """Write ``pack_best_fit(docs, **pack_options)`` to a new Parquet directory and return the stored sequences."""
    sequences = pack_best_fit(docs, **pack_options)
    sequences.write.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sequences.schema).parquet(literal_path(path))


def unpack_segments(sequences: DataFrame) -> DataFrame:
    """Return ``doc_id, start, length, sequence_id, offset, ids`` per segment. Order by ``start`` to rebuild a document."""
    return (
        sequences.select("*", F.posexplode("doc_ids").alias("place", "doc_id"))
        .selectExpr(
            "*",
            "cu_seqlens[place] AS offset",
            "cu_seqlens[place + 1] - cu_seqlens[place] AS length",
        )
        .selectExpr(
            "doc_id",
            "starts[place] AS start",
            "bigint(length)",
            "sequence_id",
            "bigint(offset)",
            "substring(input_ids, offset * id_bytes + 1, length * id_bytes) AS ids",
        )
    )


def as_matrix(sequences: pa.RecordBatch, column: str = "input_ids") -> np.ndarray:
    """Return a 2D view of a non-empty batch's ``input_ids`` or ``position_ids``, with one row per sequence."""
    values, _ = from_binary_array(
        sequences[column], np.dtype(f"<u{sequences['id_bytes'][0]}")
    )
    return values.reshape(sequences.num_rows, -1)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the fullest bin they fit in. Return each item's bin and offset within it."""
    capacity_tree = _CapacitySegmentTree(capacity)
    bins_by_free_space = defaultdict(list)
    n_bins = 0
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        free_space = capacity_tree.tightest(length)
        if free_space == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = bins_by_free_space[free_space].pop()
            capacity_tree.mark(free_space, bool(bins_by_free_space[free_space]))
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            bins_by_free_space[free_space - length].append(bin_id)
            capacity_tree.mark(free_space - length, True)
    return bins, offsets


class _CapacitySegmentTree:
    """A max segment tree over the remaining capacities of the open bins.

    Its size depends on the bin capacity, not the number of bins. A new, empty bin is always available.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self.mark(capacity, True)

    def mark(self, free_space: int, is_available: bool) -> None:
        largest = self._largest
        node = self._leaves + free_space
        value = free_space * is_available
        while node and largest[node] != value:
            largest[node] = value
            node, value = node >> 1, max(value, largest[node ^ 1])

    def tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves


def _tokenize_to_segments(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, max_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], TOKEN_SLICE_BYTES):
            ids, bounds = encoder.encode(texts)
            doc_idx, starts, lengths = split_at_multiples(
                np.zeros(len(texts), np.int64), np.diff(bounds), max_length
            )
            doc_ids = batch["doc_id"][rows].take(doc_idx)
            segment_tokens = to_binary_array(ids, sizes_to_offsets(lengths))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "length": lengths,
                    "ids": segment_tokens,
                }
            )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_tokens = [], 0
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for rows in chunk_by_size(lengths, min(shard_tokens, _TOKENS_PER_BATCH)):
            buffer.append(batch[rows])
            buffered_tokens += lengths[rows].sum()
            if buffered_tokens >= shard_tokens:
                yield pa.concat_batches(buffer)
                buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], spec: _SequenceSpec, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << 32
    for shard in _group_into_shards(batches, shard_tokens):
        bins, offsets = best_fit_decreasing(
            shard["length"].to_numpy(), spec.sequence_length
        )
        order = np.lexsort((offsets, bins))
        bounds = sizes_to_offsets(np.bincount(bins))
        for rows in chunk_by_size(
            np.full(len(bounds) - 1, spec.sequence_length), _TOKENS_PER_BATCH
        ):
            segment_idx = order[bounds[rows.start] : bounds[rows.stop]]
            yield _build_sequence_batch(
                shard.take(segment_idx),
                bins[segment_idx] - rows.start,
                offsets[segment_idx],
                first_id,
                spec,
            )
            first_id += rows.stop - rows.start


def _build_sequence_batch(
    segments: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray,
    first_id: int,
    spec: _SequenceSpec,
) -> pa.RecordBatch:
    """Copy segments into padded sequences. Segments must be sorted by row and offset."""
    lengths = segments["length"].to_numpy()
    bounds = sizes_to_offsets(np.bincount(rows))
    row_idx = np.arange(len(bounds))
    row_bounds = row_idx * spec.sequence_length
    input_ids = np.full(row_bounds[-1], spec.pad_id, spec.dtype)
    position_ids = np.zeros(row_bounds[-1], spec.dtype)
    token_idx = spans(row_bounds[rows] + offsets, lengths)
    input_ids[token_idx] = from_binary_array(segments["ids"], spec.dtype)[0]
    position_ids[token_idx] = spans(np.zeros_like(lengths), lengths)
    return pa.record_batch(
        {
            "sequence_id": first_id + row_idx[:-1],
            "id_bytes": np.full(len(bounds) - 1, spec.dtype.itemsize, np.int32),
            "input_ids": to_binary_array(input_ids, row_bounds),
            "position_ids": to_binary_array(position_ids, row_bounds),
            "cu_seqlens": to_list_array(
                np.insert(offsets + lengths, bounds[:-1], 0).astype(np.int32),
                bounds + row_idx,
            ),
            "doc_ids": to_list_array(segments["doc_id"], bounds),
            "starts": to_list_array(segments["start"], bounds),
        }
    )

"""Remove long duplicate substrings from a corpus using a bucketed sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is its minimizer: the position of the n-gram (about a
third of a window long) with the lowest hash. Equal windows therefore have the same anchor offset and anchor n-gram.
Adjacent windows usually share an anchor, and the span they cover together is a *piece*. Only suffixes that start at
anchors (about one in 140) are sorted, and only within the *bucket* for their n-gram. Sorting these suffixes and the
reversed bytes before them gives the longest common prefix (LCP) on each side of any two anchors, which determines
which of their windows are equal.

Hashes only select which suffixes are compared. Window equality is checked on the actual bytes.

Word-level duplicates are found with the same algorithm, after replacing each word with its 64-bit hash.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.llm.batches import (
    to_binary_array,
    to_list_array,
    chunk_by_size,
    sizes_to_offsets,
    from_binary_array,
    map_texts,
    iter_text_slices,
)
from phonolink.llm.corpus import select_keyed_texts
from phonolink.llm.deep_shallow import deep_shallow_sort
from phonolink.llm.words import HASH_MULTIPLIER, Words, sliding_uint64_view
from phonolink.operators.records import union_all
from phonolink.operators.skew import apply_to_small_groups, skew_safe_lookup
from phonolink.runtime import materialize, release_materialized

# Maximum number of pieces from one bucket that a task sorts (tens of megabytes).
PIECES_PER_TASK = 20_000

_WINDOWS_PER_STEP = 1 << 15
_PIECE_BYTES_PER_BATCH = 4 << 20
_SPLIT_FANOUT = 8
_WORD_HASH_BYTES = 8
_ANCHORS_SCHEMA = "anchors array<struct<bucket: long, start: int, lead: int, length: int, echo_end: int>>"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)
_RESULT_WITH_WORDS_SCHEMA = (
    f"{_RESULT_SCHEMA}, passages array<struct<start: int, end: int>>, cleaned binary"
)

_Encoder = Callable[[pa.Array], pa.Array]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    pieces_per_task: int = PIECES_PER_TASK,
    min_words: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings from the UTF-8 bytes of each text and return ``doc_id, n_bytes, spans, kept``.

    A byte is removed if it is in a substring of ``min_bytes`` that also occurs elsewhere, in the same document or
    another. All occurrences are removed, including overlapping ones, and substrings never cross document boundaries.
    ``spans`` lists the merged removed ranges as ``start, end``. ``kept`` holds the remaining bytes, which may be cut
    in the middle of a multi-byte character.

    If ``min_words`` is set, the same rules also apply to sequences of that many words, regardless of byte length.
    Words are split on any run of ASCII whitespace and compared ignoring ASCII case. This adds two columns:
    ``passages`` lists the merged ranges of duplicate words as ``start, end`` byte offsets, and ``cleaned`` holds the
    bytes outside both ``spans`` and ``passages``. The other columns are unaffected.

    Null text is treated as empty. Identical rows count as separate occurrences. IDs may be null or duplicated.
    """
    if min_bytes < 8 or pieces_per_task < 2:
        raise ValueError("min_bytes must be at least 8, and pieces_per_task at least 2")
    if min_words is not None and min_words < 2:
        raise ValueError("min_words must be at least 2")
    joined = texts = select_keyed_texts(docs)
    ranges_by_column = {
        "byte_marks": _find_duplicate_ranges(
            texts, lambda chunk: chunk, 1, min_bytes, pieces_per_task
        )
    }
    if min_words:
        ranges_by_column["word_marks"] = _find_duplicate_ranges(
            texts, _encode_word_hashes, _WORD_HASH_BYTES, min_words, pieces_per_task
        )
    for name, ranges_by_row in ranges_by_column.items():
        joined = joined.join(
            ranges_by_row.withColumnRenamed("marks", name).hint("shuffle_hash"),
            "row_key",
            "left",
        )
    sorted_range_exprs = [
        f"sort_array(coalesce({name}, array())) AS {name}" for name in ranges_by_column
    ]
    return joined.selectExpr("row_key.doc_id", "text", *sorted_range_exprs).mapInArrow(
        _remove_duplicate_spans,
        _RESULT_WITH_WORDS_SCHEMA if min_words else _RESULT_SCHEMA,
    )


def _encode_word_hashes(texts: pa.Array) -> pa.Array:
    words = Words.between_white_space(texts)
    return to_binary_array(words.hashes(), words.bounds)


def _find_duplicate_ranges(
    texts: DataFrame,
    encode: _Encoder,
    unit_bytes: int,
    min_units: int,
    pieces_per_task: int,
) -> DataFrame:
    """Return ``row_key, marks``, the duplicate ranges in units (bytes or words). ``encode`` emits ``unit_bytes`` per unit."""
    window = unit_bytes * min_units
    with_anchors = map_texts(
        texts,
        lambda chunk: {"anchors": _compute_anchors(encode(chunk), window)},
        _ANCHORS_SCHEMA,
    )
    anchors = materialize(with_anchors.select("row_key", F.inline("anchors")))
    range_dfs = _find_duplicates_in_pieces(
        _extract_candidate_pieces(texts, anchors, encode), window, pieces_per_task
    )
    periodic_ranges = anchors.where("echo_end > 0").selectExpr(
        "row_key", "start", "echo_end AS end"
    )
    # Different units can share leading or trailing bytes, so only count units fully inside a duplicate range.
    unit_range_expr = f"struct(int((start + {unit_bytes - 1}) div {unit_bytes}) AS start, int(end div {unit_bytes}) AS end)"
    ranges_by_row = materialize(
        union_all([periodic_ranges, *range_dfs])
        .groupBy("row_key")
        .agg(F.expr(f"collect_set({unit_range_expr}) AS marks"))
    )
    release_materialized(anchors, *range_dfs)
    return ranges_by_row


def _anchor_gram_bytes(window: int) -> int:
    """Return the anchor n-gram size in bytes: the largest power of two within a third of a window, but at least 8."""
    return max(8, 1 << (window // 3).bit_length() - 1)


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, anchor position and anchor hash of each window whose anchor differs from the previous one's."""
    gram_bytes = _anchor_gram_bytes(window)
    grams_per_window = window - gram_bytes + 1
    position_bits = (_WINDOWS_PER_STEP + window).bit_length()
    positions = np.arange(_WINDOWS_PER_STEP + window, dtype=np.uint64)
    changes = [np.empty((3, 0), np.int64)]
    for base in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        hashes = (
            sliding_uint64_view(data[base : base + _WINDOWS_PER_STEP + window - 1])
            * HASH_MULTIPLIER
        )
        width = 8
        hashes ^= hashes >> 29
        while width < gram_bytes:
            hashes = hashes[:-width] * (HASH_MULTIPLIER + width) + hashes[width:]
            width = 2 * width
        minimizers = hashes >> position_bits << position_bits | positions[: len(hashes)]
        width = 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        change_starts = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        )
        anchors = minimizers[change_starts].view(np.int64) & (1 << position_bits) - 1
        changes.append(
            np.stack(
                [base + change_starts, base + anchors, hashes[anchors].view(np.int64)]
            )
        )
    changes = np.concatenate(changes, axis=1)
    return tuple(changes[:, np.diff(changes[1], prepend=-1) != 0])


def _compute_anchors(texts: pa.Array, window: int) -> pa.Array:
    """Return the pieces of each text. ``lead`` is the anchor's byte offset from the piece's ``start``.

    Periodic text produces one piece per period. Consecutive identical pieces are collapsed into the first, and
    ``echo_end`` records the end offset of the last.
    """
    data, bounds = from_binary_array(texts)
    change_starts, anchors, buckets = _find_anchor_changes(data, window)
    starts = np.union1d(change_starts, bounds[:-1][np.diff(bounds) >= window])
    last_starts = bounds[np.searchsorted(bounds, starts, "right")] - window
    ends = (
        np.minimum(np.append(starts[1:] - 1, len(data))[: len(starts)], last_starts)
        + window
    )
    starts, ends = starts[starts <= last_starts], ends[starts <= last_starts]
    change_idx = np.searchsorted(change_starts, starts, "right") - 1
    leads = anchors[change_idx] - starts
    buckets = buckets[change_idx]
    text_idx = np.searchsorted(bounds, starts, "right") - 1

    is_repeat = np.zeros(len(starts), bool)
    raw = data.tobytes()
    for i in np.flatnonzero(
        (buckets[1:] == buckets[:-1]) & (text_idx[1:] == text_idx[:-1])
    ):
        is_repeat[i + 1] = raw[starts[i] : ends[i]] == raw[starts[i + 1] : ends[i + 1]]
    first_idx = np.flatnonzero(~is_repeat)
    last_idx = np.append(first_idx[1:], len(starts))[: len(first_idx)] - 1
    text_starts = bounds[text_idx[first_idx]]
    fields = {
        "start": starts[first_idx] - text_starts,
        "lead": leads[first_idx],
        "length": ends[first_idx] - starts[first_idx],
        "echo_end": np.where(last_idx > first_idx, ends[last_idx] - text_starts, 0),
    }
    pieces = pa.StructArray.from_arrays(
        [buckets[first_idx], *(field.astype(np.int32) for field in fields.values())],
        ["bucket", *fields],
    )
    return to_list_array(pieces, np.searchsorted(starts[first_idx], bounds))


def _slice_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches into slices of bounded text size and yield each slice with its texts."""
    return (
        (batch[rows], texts)
        for batch in batches
        for rows, texts in iter_text_slices(batch["text"])
    )


def _extract_candidate_pieces(
    texts: DataFrame, anchors: DataFrame, encode: _Encoder
) -> DataFrame:
    """Return ``row_key, start, length, bucket, lead, bytes`` for pieces that share a bucket with another piece."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in _slice_batches(batches):
            data, bounds = from_binary_array(encode(batch_texts))
            candidates, text_idx = (
                batch["wanted"].flatten(),
                batch["wanted"].value_parent_indices().to_numpy(),
            )
            lengths = candidates.field("length").to_numpy()
            for chunk in chunk_by_size(lengths, _PIECE_BYTES_PER_BATCH):
                columns = {
                    name: candidates.field(name)[chunk]
                    for name in ("start", "length", "bucket", "lead")
                }
                starts = bounds[text_idx[chunk]] + columns["start"].to_numpy()
                piece_bytes = [
                    data[start : start + size].tobytes()
                    for start, size in zip(starts.tolist(), lengths[chunk].tolist())
                ]
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"].take(text_idx[chunk]),
                        **columns,
                        "bytes": piece_bytes,
                    }
                )

    shared_buckets = anchors.groupBy("bucket").count().where("count > 1")
    candidates_by_row = (
        skew_safe_lookup(anchors, shared_buckets, ["bucket"], "semi")
        .groupBy("row_key")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "length", "bucket", "lead"))
            ).alias("wanted")
        )
    )
    key_type = texts.schema["row_key"].dataType.simpleString()
    return texts.join(candidates_by_row.hint("shuffle_hash"), "row_key").mapInArrow(
        extract_pieces,
        f"row_key {key_type}, start int, length int, bucket long, lead int, bytes binary",
    )


def _find_duplicates_in_pieces(
    pieces: DataFrame, window: int, pieces_per_task: int
) -> list[DataFrame]:
    """Return DataFrames of ``row_key, start, end`` that together cover all duplicate windows in the pieces.

    Identical pieces are marked as duplicates in full, and only one copy is sorted. A bucket that is still too large
    for one task is split on progressively longer contexts, up to a full window, at which point each bucket holds
    a single distinct window.
    """
    range_dfs = []
    dfs_to_release = []
    lead_range = window
    while pieces is not None:
        pieces = materialize(
            pieces.withColumn("digest", F.unhex(F.sha2("bytes", 256))), "zstd"
        )
        distinct = materialize(_deduplicate_pieces(pieces), "zstd")
        repeated_windows, oversized = apply_to_small_groups(
            distinct.select("id", "bucket", "lead", "bytes", "is_repeated"),
            "bucket",
            lambda pdf: _find_repeated_windows(pdf, window),
            "id long, first int, last int",
            pieces_per_task,
        )
        full_matches = skew_safe_lookup(
            pieces, distinct.where("is_repeated").select("digest"), ["digest"], "semi"
        )
        partial_matches = repeated_windows.join(
            distinct.select("id", "row_key", "start").hint("shuffle_hash"), "id"
        )
        range_dfs.append(
            materialize(
                full_matches.selectExpr(
                    "row_key", "start", "start + length AS end"
                ).union(
                    partial_matches.selectExpr(
                        "row_key", "start + first", f"start + last + {window}"
                    )
                )
            )
        )
        release_materialized(pieces)
        dfs_to_release.append(distinct)
        lead_range = -(-lead_range // _SPLIT_FANOUT)
        pieces = (
            None
            if oversized is None
            else _split_buckets(
                distinct.join(oversized, "id", "semi"), window, lead_range
            )
        )
    release_materialized(*dfs_to_release)
    return range_dfs


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces and assign each an ``id``. ``row_key`` is null unless the piece occurs exactly once."""
    return (
        pieces.groupBy("bucket", "lead", "digest", "bytes")
        .agg(
            F.expr("count(*) > 1 OR count(row_key) = 0 AS is_repeated"),
            F.expr(
                "struct(min(row_key.doc_id) AS doc_id, min(row_key.text_hash) AS text_hash) AS row_key"
            ),
            F.min("start").alias("start"),
        )
        .withColumns(
            {
                "row_key": F.expr("IF(is_repeated, NULL, row_key)"),
                "id": F.monotonically_increasing_id(),
            }
        )
    )


def _split_buckets(pieces: DataFrame, window: int, lead_range: int) -> DataFrame:
    """Split each piece's windows into ranges of ``lead`` and rebucket each range by the bytes its windows share."""
    min_lead_expr = f"{window} - length(bytes) + lead"
    return (
        pieces.selectExpr(
            "*",
            f"explode(sequence(({min_lead_expr}) div {lead_range}, lead div {lead_range})) AS range",
        )
        .withColumn("floor", (F.col("range") * lead_range).cast("int"))
        .selectExpr(
            "*",
            f"greatest({min_lead_expr}, floor) AS low",
            f"least(lead, floor + {lead_range - 1}) AS high",
        )
        .selectExpr(
            "row_key",
            "start + lead - high AS start",
            f"{window} + high - low AS length",
            f"xxhash64(floor, substring(bytes, lead - floor + 1, {window - lead_range + 1})) AS bucket",
            "high AS lead",
            f"substring(bytes, lead - high + 1, {window} + high - low) AS bytes",
        )
    )


def _compute_ranks_and_lcp(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's sort rank and the LCP array (each rank's common prefix length with the previous rank)."""
    order, lcp = np.array(list(deep_shallow_sort(strings)), np.int64).reshape(-1, 2).T
    return np.argsort(order), lcp


def _find_repeated_windows(pieces: pd.DataFrame, window: int) -> pd.DataFrame:
    """Return the offsets of the ``first`` and ``last`` duplicate window in each piece. A piece's windows all overlap."""
    in_unresolved_bucket = pieces["bucket"].isin(
        pieces["bucket"][~pieces["is_repeated"]]
    )
    pieces = pieces[in_unresolved_bucket & pieces["bucket"].duplicated(keep=False)]
    leads = pieces["lead"].to_numpy()
    lengths = np.fromiter(map(len, pieces["bytes"]), np.int64)
    piece_leads = list(zip(pieces["bytes"], leads.tolist()))
    rank_after, lcp_after = _compute_ranks_and_lcp(
        [piece[lead:] for piece, lead in piece_leads]
    )
    rank_before, lcp_before = _compute_ranks_and_lcp(
        [piece[:lead][::-1] for piece, lead in piece_leads]
    )

    first = np.full(len(piece_leads), -1, np.int32)
    last = np.full(len(piece_leads), -1, np.int32)
    for lead in range(leads.max(initial=-1) + 1):
        candidates = np.flatnonzero(
            (lead <= leads) & (leads - lead + window <= lengths)
        )
        class_after = np.cumsum(lcp_after < window - lead)[rank_after[candidates]]
        class_before = np.cumsum(lcp_before < lead)[rank_before[candidates]]
        repeated = candidates[
            pd.Index(class_after << 32 | class_before).duplicated(keep=False)
        ]
        first[repeated] = leads[repeated] - lead
        last[repeated] = np.maximum(last[repeated], first[repeated])
    return pd.DataFrame({"id": pieces["id"], "first": first, "last": last})[first >= 0]


def _merge_ranges(
    range_lists: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's sorted ranges. Return starts and ends, relative to the first text's start, and text indices."""
    ranges = range_lists.flatten()
    text_idx = range_lists.value_parent_indices().to_numpy()
    starts = ranges.field("start").to_numpy() + bounds[text_idx]
    max_ends = np.maximum.accumulate(ranges.field("end").to_numpy() + bounds[text_idx])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    return (
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
        text_idx[is_boundary[:-1]],
    )


def _merge_word_ranges(
    range_lists: pa.Array, texts: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge ranges of word indices with ``_merge_ranges`` and convert the result to byte offsets."""
    words = Words.between_white_space(texts)
    start_idx, end_idx, text_idx = _merge_ranges(range_lists, words.bounds)
    # ``Words`` pads each text with a leading and a trailing space.
    shifts = words.byte_bounds[text_idx] + 1 - bounds[text_idx]
    return (
        words.starts[start_idx] - shifts,
        words.starts[end_idx - 1] + words.sizes[end_idx - 1] - shifts,
        text_idx,
    )


def _to_span_array(
    starts: np.ndarray, ends: np.ndarray, text_idx: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    relative_offsets = [
        (offsets - bounds[text_idx]).astype(np.int32) for offsets in (starts, ends)
    ]
    span_bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
    return to_list_array(
        pa.StructArray.from_arrays(relative_offsets, ["start", "end"]), span_bounds
    )


def _remove_byte_ranges(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each text with the given byte ranges removed. Ranges may overlap."""
    gap_starts = np.append(0, np.sort(ends))
    gap_ends = np.maximum(np.append(np.sort(starts), len(data)), gap_starts)
    remaining = np.concatenate(
        [data[start:end] for start, end in zip(gap_starts.tolist(), gap_ends.tolist())]
    )
    gap_idx = np.searchsorted(gap_starts, bounds, "right") - 1
    return to_binary_array(
        remaining,
        sizes_to_offsets(gap_ends - gap_starts)[gap_idx] + bounds - gap_starts[gap_idx],
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _slice_batches(batches):
        data, bounds = from_binary_array(texts)
        starts, ends, text_idx = _merge_ranges(batch["byte_marks"], bounds)
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(bounds),
            "spans": _to_span_array(starts, ends, text_idx, bounds),
            "kept": _remove_byte_ranges(data, bounds, starts, ends),
        }
        if "word_marks" in batch.schema.names:
            word_starts, word_ends, text_idx = _merge_word_ranges(
                batch["word_marks"], texts, bounds
            )
            columns["passages"] = _to_span_array(
                word_starts, word_ends, text_idx, bounds
            )
            columns["cleaned"] = _remove_byte_ranges(
                data, bounds, np.append(starts, word_starts), np.append(ends, word_ends)
            )
        yield pa.record_batch(columns)

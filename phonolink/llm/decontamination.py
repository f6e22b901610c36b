"""Detect benchmark items in training documents, including reformatted or lightly edited copies.

Every sliding window with the length of some item is a candidate leak, and a shorter document counts as a single
window. Windows and items are fingerprinted with SimHash, a multi-index search finds all items within a Hamming radius
of a window, and matches are verified by exact weighted shingle similarity. Windows with too few benchmark shingles to
pass verification are pruned before fingerprinting, which skips nearly all clean text without losing any matches.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from phonolink.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    map_texts,
    broadcast_lazy_singleton,
    spans,
    make_text_udf,
)
from phonolink.llm.corpus import select_id_and_text
from phonolink.llm.hamming_index import HammingIndex, compute_simhashes
from phonolink.llm.words import Words
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import materialize, release_materialized

# Maximum shingles per broadcast index, at 10 bytes each. Larger benchmarks are searched in multiple passes.
SHINGLES_PER_PASS = 2_000_000

# Weight of a shingle unique to one item. Shingles shared by all items, such as a prompt, get a much lower weight.
_MAX_SHINGLE_WEIGHT = 64
_WINDOWS_PER_STEP = 1 << 16
_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "distance": pa.int32(),
        "first_word": pa.int32(),
        "n_words": pa.int32(),
    }
)
_LEAKS_DDL = from_arrow_type(pa.list_(_LEAK_TYPE)).simpleString()


@dataclass(frozen=True)
class LeakRule:
    """Criteria for matching a document window to a benchmark item.

    Words are lowercased runs of letters and digits. Shingles are weighted by inverse document frequency (IDF) across
    items, and similarity is the weighted Dice coefficient. An item with fewer words than a shingle must match
    word for word. Verbatim copies are always found. At exactly ``min_similarity``, a few percent of edited copies and
    about a fifth of truncated copies fall outside the default ``radius``. ``blocks`` only affects performance.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    blocks: int = 8

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
        ):
            raise ValueError(f"{self} is out of range")
        if self.blocks not in (4, 8, 16):
            raise ValueError(
                f"a fingerprint is cut into 4, 8 or 16 blocks, not {self.blocks}"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shingles_per_pass: int = SHINGLES_PER_PASS,
) -> DataFrame:
    """Return ``doc_id, leaks`` for every row, given a ``benchmark`` of ``item_id, text``. Documents are not shuffled.

    ``leaks`` holds the most similar window for each matched item (the earliest on ties), ordered by item:
    ``item_id, similarity, distance, first_word, n_words``. Null texts and texts without words never match, on either
    side. Duplicate items count once, and null or duplicate IDs pass through.
    """
    results = select_id_and_text(docs).withColumn("leaks", F.array().cast(_LEAKS_DDL))
    for pass_idx, search_udf in enumerate(
        _build_search_udfs(benchmark, rule, shingles_per_pass)
    ):
        results = (materialize(results) if pass_idx else results).withColumn(
            "leaks", F.concat("leaks", search_udf("text"))
        )
    return results.select("doc_id", F.sort_array("leaks").alias("leaks"))


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shingles_per_pass: int = SHINGLES_PER_PASS,
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_leaks`` detects a leak, preserving all columns."""
    for pass_idx, search_udf in enumerate(
        _build_search_udfs(benchmark, rule, shingles_per_pass)
    ):
        docs = (materialize(docs) if pass_idx else docs).where(
            F.size(search_udf("text")) == 0
        )
    return docs


def _build_search_udfs(
    benchmark: DataFrame, rule: LeakRule, shingles_per_pass: int
) -> Iterator[Callable[[str], Column]]:
    """Yield one search UDF per benchmark shard. Shards are split in half until they are small enough to broadcast."""
    items = materialize(_build_weighted_items(benchmark, rule.shingle_words))
    pending_shards = [(1, 0)]
    while pending_shards:
        modulus, remainder = pending_shards.pop()
        shard = items.where(f"pmod(key, {modulus}) = {remainder}")
        n_items, n_shingles = shard.selectExpr(
            "count(DISTINCT key)", "sum(size(shingles))"
        ).first()
        if n_items > 1 and n_shingles > shingles_per_pass:
            pending_shards += [
                (2 * modulus, remainder),
                (2 * modulus, remainder + modulus),
            ]
        elif n_items:
            get_indexes = broadcast_lazy_singleton(
                benchmark.sparkSession,
                _build_indexes_by_width,
                shard.toArrow(),
                vars(rule),
            )
            yield make_text_udf(
                lambda texts, get_indexes=get_indexes: _find_leaks_in_batch(
                    texts, get_indexes()
                ),
                _LEAKS_DDL,
            )
    release_materialized(items)


def _build_weighted_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return ``key, item_id, width, shingles, weights``, with IDF weights computed over the whole benchmark."""

    def extract_shingles(texts: pa.Array) -> dict:
        words = Words.between_punctuation(texts)
        shingles, offsets = words.shingles(width, short_as_one=True)
        widths = np.minimum(np.diff(words.bounds), width)
        return {
            "width": widths,
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    distinct_items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    ).distinct()
    items = map_texts(
        distinct_items.withColumn("key", F.xxhash64("item_id", "text")),
        extract_shingles,
        "width long, shingles array<long>",
    )
    item_shingles = materialize(
        items.select("key", "item_id", "width", F.explode("shingles").alias("shingle"))
    )
    n_items = max(item_shingles.select("key").distinct().count(), 1)
    weight = F.ceil(
        _MAX_SHINGLE_WEIGHT
        * (F.log1p(n_items / F.count_distinct("key")) / F.log1p(F.lit(n_items)))
    )
    return (
        skew_safe_lookup(
            item_shingles,
            item_shingles.groupBy("shingle").agg(weight.cast("short").alias("weight")),
            ["shingle"],
        )
        .groupBy("key", "item_id", "width")
        .agg(F.collect_list(F.struct("shingle", "weight")).alias("pairs"))
        .selectExpr(
            "key",
            "item_id",
            "width",
            "pairs.shingle AS shingles",
            "pairs.weight AS weights",
        )
    )


class _ItemIndex:
    """Search index over benchmark items with the same shingle width. An item's *size* is its number of shingles."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self.width = items["width"][0].as_py()
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        shingles, self._bounds = from_list_array(items["shingles"].combine_chunks())
        shingles, weights = (
            shingles.view(np.uint64),
            from_list_array(items["weights"].combine_chunks())[0],
        )
        self._numbers, vocabulary = pd.factorize(shingles)
        self._vocabulary = pd.Index(vocabulary)
        self._weights = np.zeros(len(vocabulary), np.int16)
        self._weights[self._numbers] = weights

        sizes = np.diff(self._bounds)
        self._totals = np.diff(sizes_to_offsets(weights)[self._bounds])
        self._lightest = pd.Series(self._totals).groupby(sizes).min().to_dict()
        fingerprints = [
            compute_simhashes(
                shingles[start:end], weights[start:end], [0], [end - start]
            )
            for start, end in zip(self._bounds[:-1], self._bounds[1:])
        ]
        self._near = HammingIndex(
            np.concatenate(fingerprints), sizes, rule.radius, rule.blocks
        )

    def leaks(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Yield ``(text index, leak)`` with the best window for each matching text and item."""
        best_matches = {}
        vocab_ids = self._vocabulary.get_indexer(shingles)
        for start, size, weight, item_idx, distance in self._candidates(
            shingles, vocab_ids, offsets
        ):
            text_idx = int(np.searchsorted(offsets, start, "right")) - 1
            item_counts = Counter(
                self._numbers[
                    self._bounds[item_idx] : self._bounds[item_idx + 1]
                ].tolist()
            )
            overlap = item_counts & Counter(vocab_ids[start : start + size].tolist())
            similarity = (
                2
                * int(self._weights[list(overlap.elements())].sum())
                / (weight + int(self._totals[item_idx]))
            )
            if similarity >= self._rule.min_similarity:
                match = (
                    -similarity,
                    start - int(offsets[text_idx]),
                    distance,
                    size + self.width - 1,
                )
                best_matches[text_idx, item_idx] = min(
                    match, best_matches.get((text_idx, item_idx), match)
                )
        for (text_idx, item_idx), (
            neg_similarity,
            first_word,
            distance,
            n_words,
        ) in best_matches.items():
            yield text_idx, (
                self._ids[item_idx],
                -neg_similarity,
                distance,
                first_word,
                n_words,
            )

    def _candidates(
        self, shingles: np.ndarray, vocab_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(start, size, weight, item index, distance)`` for each window and item within the Hamming radius.

        Out-of-vocabulary shingles count toward a window's weight but not its fingerprint, where they would add noise.
        """
        for chunk_start in range(0, len(shingles), _WINDOWS_PER_STEP):
            hits = chunk_start + np.flatnonzero(
                vocab_ids[
                    chunk_start : chunk_start + _WINDOWS_PER_STEP + max(self._lightest)
                ]
                >= 0
            )
            weights = self._weights[vocab_ids[hits]]
            cum_weights = sizes_to_offsets(weights)
            text_end_indices = np.searchsorted(offsets, hits, "right")
            text_starts = offsets[text_end_indices - 1]
            text_ends = offsets[text_end_indices]
            for size, min_item_weight in self._lightest.items() if len(hits) else ():
                # Enumerate the windows within each text that contain a vocabulary hit, grouped by their first hit.
                min_starts = np.maximum.reduce(
                    [
                        hits - size + 1,
                        text_starts,
                        np.append(chunk_start, hits[:-1] + 1),
                    ]
                )
                last_starts = np.maximum(text_ends - size, text_starts)
                max_starts = np.minimum(
                    np.minimum(hits, last_starts), chunk_start + _WINDOWS_PER_STEP - 1
                )
                counts = np.maximum(max_starts - min_starts + 1, 0)
                starts = spans(min_starts, counts)
                hit_starts = np.repeat(np.arange(len(hits)), counts)
                sizes = np.minimum(text_ends[hit_starts] - starts, size)
                hit_ends = np.searchsorted(hits, starts + sizes)
                max_overlap = cum_weights[hit_ends] - cum_weights[hit_starts]
                window_weights = max_overlap + _MAX_SHINGLE_WEIGHT * (
                    sizes - (hit_ends - hit_starts)
                )
                candidates = np.flatnonzero(
                    2 * max_overlap / (window_weights + min_item_weight)
                    >= self._rule.min_similarity
                )
                if len(candidates):
                    fingerprints = compute_simhashes(
                        shingles[hits],
                        weights,
                        hit_starts[candidates],
                        hit_ends[candidates],
                    )
                    for query_idx, item_idx, distance in self._near.within_radius(
                        fingerprints, size
                    ):
                        window_idx = candidates[query_idx]
                        yield int(starts[window_idx]), int(sizes[window_idx]), int(
                            window_weights[window_idx]
                        ), item_idx, distance


def _build_indexes_by_width(items: pa.Table, rule: dict) -> list[_ItemIndex]:
    widths = items["width"].to_numpy()
    return [
        _ItemIndex(items.filter(widths == width), LeakRule(**rule))
        for width in np.unique(widths)
    ]


def _find_leaks_in_batch(texts: pa.Array, indexes: list[_ItemIndex]) -> pa.Array:
    words = Words.between_punctuation(texts)
    leaks = [[] for _ in range(len(texts))]
    for index in indexes:
        for text_idx, leak in index.leaks(*words.shingles(index.width)):
            leaks[text_idx].append(leak)
    return pa.array(leaks, pa.list_(_LEAK_TYPE))

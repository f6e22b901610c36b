"""Exact Jaccard self-join on word shingles, using a grouped prefix filter (Bouros, Ge and Mamoulis, 2012).

Two sets that meet the similarity threshold share a shingle in their *prefixes*, their few rarest shingles. Sets with
the same size and prefix behave identically under every filter, so they are filtered as one *group*, and only group
pairs that pass are expanded and verified. The output is the connected components, so pairs already known to be
connected are never generated: a large near-duplicate cluster costs one or two verifications per member, not per pair.

Shingles are compared by their 64-bit hashes, and whole sets by 128-bit digests.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonolink.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    map_texts,
    offsets_to_segment_ids,
    spans,
)
from phonolink.llm.corpus import select_keyed_texts, row_key
from phonolink.llm.words import Words, distinct_per_segment
from phonolink.operators.graphs import find_connected_components
from phonolink.operators.skew import join_pairs, skew_safe_lookup
from phonolink.runtime import materialize, scratch_scope

# Each shingle flips one bit of its set's parity bitmap, so the Hamming distance between two bitmaps is a lower bound
# on the size of the sets' symmetric difference.
_MAP_WORDS = range(4)


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, n_shingles, component_id, component_size`` for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its distinct shingles, or
    by a single shingle if it has fewer than ``shingle_words`` words. Two documents match if their Jaccard similarity
    is at least ``min_percent`` percent. ``component_id`` is the smallest ID in the row's connected component, and
    ``component_size`` is the component's row count, both including the row itself.

    Null texts and texts without words match nothing. Matching uses only the text, so rows with the same ID may be in
    different components. ``component_id`` is null only if every ID in the component is null.
    """
    return _compute_components(docs, shingle_words, min_percent).selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "first_row.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ID in each component (see ``jaccard_components``), preserving all columns.

    Rows with the same ID and text are deduplicated to a single row.
    """
    canonical_keys = (
        _compute_components(docs, shingle_words, min_percent)
        .filter("row_key = first_row")
        .select("row_key")
    )
    rows = docs.select(row_key(docs).alias("row_key"), F.struct("*").alias("row"))
    return (
        rows.join(canonical_keys.hint("shuffle_hash"), "row_key", "semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _compute_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``row_key, n_shingles, first_row, component_size`` for every row."""
    if width < 1 or percent not in range(1, 101):
        raise ValueError(
            "shingle_words must be positive, and min_percent a whole number from 1 to 100"
        )
    texts = select_keyed_texts(docs)
    rows = materialize(
        map_texts(
            texts,
            lambda batch: _summarize_shingle_sets(batch, width, percent),
            "size long, digest binary, sample array<long>",
        )
    )
    sort_key = F.struct(F.isnull("row_key.doc_id"), "row_key")
    distinct_sets = materialize(
        rows.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n_rows"))
    )
    with scratch_scope() as keep:
        sets = _load_shingle_sets(
            texts,
            materialize(_filter_candidate_sets(rows, distinct_sets, percent)),
            width,
        )
        clustered = keep(
            _cluster_similar_sets(sets, percent).join(distinct_sets, "digest")
        )
    component_stats = clustered.groupBy("component").agg(
        F.min("first").alias("least"), F.sum("n_rows").alias("n_linked")
    )
    set_components = distinct_sets.join(
        skew_safe_lookup(
            clustered.select("digest", "component"), component_stats, ["component"]
        ).hint("shuffle_hash"),
        "digest",
        "left",
    )
    return skew_safe_lookup(
        rows.drop("sample"), set_components.drop("size"), ["digest"], "left"
    ).selectExpr(
        "row_key",
        "size AS n_shingles",
        "coalesce(least.row_key, first.row_key, row_key) AS first_row",
        "coalesce(n_linked, n_rows, 1) AS component_size",
    )


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's distinct shingles sorted by hash, along with the set offsets and set digests."""
    shingles, offsets = distinct_per_segment(
        *Words.between_white_space(texts).shingles(width, short_as_one=True)
    )
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    return shingles.view(np.int64), offsets, pa.array(digests, pa.binary())


def _sample_percent(percent: int) -> int:
    return min(100, 2 * (100 - percent) + 1)


def _summarize_shingle_sets(texts: pa.Array, width: int, percent: int) -> dict:
    shingles, offsets, digests = _build_shingle_sets(texts, width)
    sample_sizes = (np.diff(offsets) * _sample_percent(percent) + 99) // 100
    sample = to_list_array(
        shingles[spans(offsets[:-1], sample_sizes)], sizes_to_offsets(sample_sizes)
    )
    return {"size": np.diff(offsets), "digest": digests, "sample": sample}


def _filter_candidate_sets(
    rows: DataFrame, distinct_sets: DataFrame, percent: int
) -> DataFrame:
    """Return one row key per distinct set that may have a match. Most sets have none and are pruned here.

    This is a prefix filter in hash order, with no false negatives. If each set's sample is its first fraction ``f``,
    the samples of two sets with similarity ``t`` overlap in at least a fraction ``f + t - 1`` of either set's size.
    """
    unshared_counts = (
        rows.select(
            F.xxhash64("digest").alias("owner"), F.explode("sample").alias("shingle")
        )
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("n_unshared"))
    )
    sample_percent = _sample_percent(percent)
    n_shared = f"(size * {sample_percent} + 99) div 100 - coalesce(n_unshared, 0)"
    return (
        distinct_sets.withColumn("owner", F.xxhash64("digest"))
        .join(unshared_counts.hint("shuffle_hash"), "owner", "left")
        .filter(f"100 * ({n_shared}) >= {sample_percent + percent - 100} * size")
        .select("first.row_key")
    )


def _load_shingle_sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Return ``node, digest, size, shingles, parity`` for the ``wanted`` rows, whose sets must be distinct."""

    def build_set_columns(batch: pa.Array) -> dict:
        shingles, offsets, digests = _build_shingle_sets(batch, width)
        n_bits = 64 * len(_MAP_WORDS)
        flip_counts = np.bincount(
            offsets_to_segment_ids(offsets) * n_bits + (shingles >> 32) % n_bits,
            minlength=len(batch) * n_bits,
        )
        parity = to_list_array(
            np.packbits(flip_counts & 1).view(np.int64),
            np.arange(len(batch) + 1) * len(_MAP_WORDS),
        )
        return {
            "digest": digests,
            "size": np.diff(offsets),
            "shingles": to_list_array(shingles, offsets),
            "parity": parity,
        }

    candidate_texts = (
        texts.join(wanted.hint("shuffle_hash"), "row_key", "semi")
        .dropDuplicates(["row_key"])
        .select("text")
    )
    sets = map_texts(
        candidate_texts,
        build_set_columns,
        "digest binary, size long, shingles array<long>, parity array<long>",
    )
    return materialize(sets.withColumn("node", F.monotonically_increasing_id()))


def _cluster_similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``digest, component`` for every set that has a match. Unmatched sets may also be included."""
    prefixes = materialize(_build_prefixes(sets, percent))
    groups = materialize(
        prefixes.groupBy("size", "n_own", "prefix").agg(F.min("node").alias("group"))
    )
    members = materialize(
        skew_safe_lookup(prefixes, groups, ["size", "n_own", "prefix"]).select(
            "node", "group"
        )
    )
    postings = groups.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).selectExpr("shingle", "group", "size", "n_own + place AS position")

    seed_pairs = (
        members.toDF("src", "dst")
        .union(_hub_candidate_pairs(postings, percent))
        .filter("src <> dst")
    )
    nodes = sets.select("node", "digest", "parity").join(
        members.hint("shuffle_hash"), "node"
    )
    nodes = materialize(
        _merge_components(
            nodes.withColumn("component", F.col("node")),
            _verified(seed_pairs, sets, percent),
        )
    )

    matched_pairs = _verified(
        _cross_component_pairs(nodes, postings, percent), sets, percent
    )
    component_edges = matched_pairs.selectExpr(
        "a.component AS src", "b.component AS dst"
    ).distinct()
    return _merge_components(nodes, component_edges).select("digest", "component")


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``node, size, n_own, prefix``, where the prefix holds the rarest shingles, of which any match shares one.

    The ``n_own`` shingles unique to a set sort first. They cannot match, so only their count is stored, and sets
    whose prefix contains no other shingles are dropped.
    """
    set_shingles = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = set_shingles.groupBy("shingle").count().filter("count > 1")
    return (
        skew_safe_lookup(set_shingles, shared_shingles, ["shingle"])
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "ordered"
            )
        )
        .selectExpr(
            "*",
            "size - size(ordered) AS n_own",
            f"size(ordered) - (size * {percent} + 99) div 100 + 1 AS n",
        )
        .filter("n > 0")
        .selectExpr("node", "size", "n_own", "slice(ordered, 1, int(n)) AS prefix")
    )


def _meets_jaccard_threshold(percent: int, overlap: str) -> Column:
    """Check whether sets ``a`` and ``b`` meet the Jaccard threshold, given that they share ``overlap`` shingles."""
    return F.expr(f"{100 + percent} * ({overlap}) >= {percent} * (a.size + b.size)")


def _passes_position_filter(percent: int) -> Column:
    """Check the length and position filters: both sets need enough shingles from their first common one onward."""
    return _meets_jaccard_threshold(
        percent, "least(a.size - a.position, b.size - b.position)"
    )


def _passes_bitmap_filter(percent: int, diff_bits_template: str) -> Column:
    n_differing = " + ".join(
        f"bit_count({diff_bits_template.format(word=word)})" for word in _MAP_WORDS
    )
    return _meets_jaccard_threshold(
        percent, f"(a.size + b.size - ({n_differing})) div 2"
    )


def _hub_candidate_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each group with up to two likely matches: the hubs of its rarest and most frequent prefix shingles.

    A shingle's hub is the group with it at the lowest position. Among near-duplicates, that group has the fewest edits.
    """
    entry = F.struct("position", "group", "size")
    hubs = postings.groupBy("shingle").agg(
        F.min(entry).alias("b"), F.count("*").alias("n_groups")
    )
    return (
        skew_safe_lookup(
            postings.select("shingle", entry.alias("a")),
            hubs.filter("n_groups > 1"),
            ["shingle"],
        )
        .filter(F.expr("a.group <> b.group") & _passes_position_filter(percent))
        .groupBy(F.col("a.group").alias("src"))
        .agg(
            F.expr(
                "array(min_by(b.group, a.position), max_by(b.group, n_groups)) AS hubs"
            )
        )
        .select("src", F.explode(F.array_distinct("hubs")).alias("dst"))
    )


def _cross_component_pairs(
    nodes: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Return every pair ``src, dst`` that passes the filters and whose components ``a`` and ``b`` still differ.

    Groups are split into one subgroup per component for filtering. A cross-component pair has at least one side
    outside its shingle's majority component (the one with the most subgroups), so only these minority entries are
    joined with the rest. In addition, the smaller set of a pair must have the shingle *early* enough to match a set of
    its own size. Two late entries are therefore never joined, which avoids pairing the many documents that share
    mostly the same boilerplate but fall below the threshold.
    """
    subgroups = nodes.groupBy("group", "component").agg(
        F.array(*[F.bit_and(F.col("parity")[word]) for word in _MAP_WORDS]).alias(
            "in_all"
        ),
        F.array(*[F.bit_or(F.col("parity")[word]) for word in _MAP_WORDS]).alias(
            "in_any"
        ),
    )
    entries = skew_safe_lookup(materialize(subgroups), postings, ["group"])
    cross_component_shingles = (
        entries.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("majority"),
            F.count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    entries = materialize(
        skew_safe_lookup(entries, cross_component_shingles, ["shingle"])
    )
    entry = F.struct("group", "component", "size", "position", "in_all", "in_any")
    is_early = F.expr(
        f"int({100 + percent} * (size - position) >= {2 * percent} * size)"
    )
    # "lane" is an extra join key: early minority entries join all entries (0), and late ones join only early ones (1).
    minority_entries = entries.filter("component <> majority").withColumn(
        "lane", 1 - is_early
    )
    candidate_entries = entries.select(
        "shingle",
        F.explode(F.sequence(F.lit(0), is_early)).alias("lane"),
        entry.alias("b"),
    )
    subgroup_pairs = materialize(
        join_pairs(
            minority_entries.select("shingle", "lane", "majority", entry.alias("a")),
            candidate_entries,
            ["shingle", "lane"],
        )
        .filter(
            F.expr("a.component < b.component OR b.component = majority")
            & _passes_position_filter(percent)
        )
        .filter(
            _passes_bitmap_filter(
                percent,
                "a.in_all[{word}] & ~b.in_any[{word}] | b.in_all[{word}] & ~a.in_any[{word}]",
            )
        )
        .selectExpr(
            *(
                f"struct({side}.group, {side}.component, {side}.size) AS {side}"
                for side in "ab"
            )
        )
        .distinct()
    )

    def expand_to_nodes(pairs: DataFrame, side: str, node_col: str) -> DataFrame:
        members = nodes.selectExpr(
            "group", "component", f"node AS {node_col}", f"parity AS {node_col}_parity"
        )
        keyed_pairs = pairs.select("*", f"{side}.group", f"{side}.component")
        return join_pairs(keyed_pairs, members, ["group", "component"]).drop(
            "group", "component"
        )

    return (
        expand_to_nodes(
            materialize(expand_to_nodes(subgroup_pairs, "a", "src")), "b", "dst"
        )
        .filter(
            _passes_bitmap_filter(percent, "src_parity[{word}] ^ dst_parity[{word}]")
        )
        .select("src", "dst", "a", "b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate ``pairs`` whose exact Jaccard similarity meets the threshold."""
    joined = pairs
    for node_col in ("src", "dst"):
        joined = skew_safe_lookup(
            joined,
            sets.selectExpr(f"node AS {node_col}", f"shingles AS {node_col}_set").hint(
                "merge"
            ),
            [node_col],
        )
    overlap = "size(array_intersect(src_set, dst_set))"
    return joined.filter(
        f"{100 + percent}L * {overlap} >= {percent}L * (size(src_set) + size(dst_set))"
    ).select(pairs.columns)


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel ``nodes`` so that components connected by ``edges`` share one component ID."""
    component_mapping = find_connected_components(materialize(edges)).toDF(
        "component", "united"
    )
    relabelled = skew_safe_lookup(nodes, component_mapping, ["component"], "left")
    return relabelled.withColumn("component", F.coalesce("united", "component")).drop(
        "united"
    )

"""The few steps that run in Python, each inside a task and on a piece of bounded size."""

import sys
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Sent along with the tasks, so that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A text in one of its buckets. ``low`` and ``high`` are the 128-bit parity map of its ``size`` trigrams.
BUCKET_MEMBER_DTYPE = np.dtype(
    [
        ("bucket", "<u4"),
        ("size", "<i4"),
        ("text_id", "<i8"),
        ("low", "<u8"),
        ("high", "<u8"),
    ]
)

# More trigrams than this fill that map, so that it tells no texts apart. Such texts carry a wide map as well.
LONG_TEXT_THRESHOLD = 80
WIDE_BITMAP_BYTES = 1024


def label_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Name each node's component by its smallest node: hook roots onto smaller ones, then flatten."""
    nodes, ends = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    src, dst = np.split(ends, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        apart = root[src] != root[dst]
        src, dst = root[src[apart]], root[dst[apart]]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})


def block_spokes(
    batches: Iterator[pa.RecordBatch], lanes: list[list[list[str]]]
) -> Iterator[pa.RecordBatch]:
    """Each ``node`` of a task with the smaller ``anchor``, the first member, of its blocks that hold several owners.

    ``lanes`` lists, for each ``_lane_no``, the columns on which the rows of each of its blocks agree.
    """
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).sort_by("node")
    nodes = table["node"].combine_chunks().dictionary_encode()
    rows = table.drop_columns("node").to_pandas().assign(node=nodes.indices.to_numpy())
    spokes = []
    for lane_no, keys in enumerate(lanes):
        lane = rows[rows["_lane_no"] == lane_no]
        for key in keys:
            members = lane.dropna(subset=key)
            blocks = members.groupby(["_lane_no", *key], sort=False)
            anchor = blocks["node"].transform("min")
            owners = blocks["owner"]
            is_spoke = (owners.transform("min") < owners.transform("max")) & (
                anchor < members["node"]
            )
            spokes.append(
                pd.DataFrame(
                    {"node": members["node"], "anchor": anchor}, dtype="int64"
                )[is_spoke]
            )
    found = pd.concat(spokes).drop_duplicates()
    yield pa.record_batch(
        {name: nodes.dictionary.take(found[name].to_numpy()) for name in found}
    )


def count_hops(edges: pd.DataFrame) -> pd.DataFrame:
    """Breadth-first search along directed edges from each component's ``root``; gives its greatest depth."""
    successors = defaultdict(list)
    for src, dst in zip(edges["src"].tolist(), edges["dst"].tolist()):
        successors[src].append(dst)
    roots = dict(zip(edges["component"].tolist(), edges["root"].tolist()))
    queue = deque((component, root, 0) for component, root in roots.items())
    seen, depths = set(roots.values()), {}
    while queue:
        component, node, hops = queue.popleft()
        depths[component] = hops
        fresh = set(successors[node]) - seen
        seen |= fresh
        queue.extend((component, successor, hops + 1) for successor in fresh)
    return pd.DataFrame({"component": list(depths), "hops": list(depths.values())})


def match_greedily(members: pd.DataFrame) -> pd.DataFrame:
    """Give each row of owner ``a``, smallest first, the smallest free row of ``b`` in any of its blocks."""
    ordered = members.sort_values("row_no")
    blocks, names = pd.factorize(ordered["block"])
    row_nos = ordered["row_no"].to_numpy()
    is_left = (ordered["owner_code"] == "a").to_numpy()
    # All blocks' queues lie in one list, each from its head to its end.
    waiting = row_nos[~is_left][np.argsort(blocks[~is_left], kind="stable")].tolist()
    sizes = np.bincount(blocks[~is_left], minlength=len(names))
    heads = (np.cumsum(sizes) - sizes).tolist()
    ends = np.cumsum(sizes).tolist()
    taken_by = {}
    for row_no, seats in groupby(
        zip(row_nos[is_left].tolist(), blocks[is_left].tolist()), itemgetter(0)
    ):
        free = []
        for _, block in seats:
            while heads[block] < ends[block] and waiting[heads[block]] in taken_by:
                heads[block] += 1
            if heads[block] < ends[block]:
                free.append(waiting[heads[block]])
        if free:
            taken_by[min(free)] = row_no
    return pd.DataFrame(
        {"a_row_no": list(taken_by.values()), "b_row_no": list(taken_by)}, dtype="int64"
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one mix of 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _hash_trigram_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams of each text as scrambled numbers, text after text, and how many each has."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(
        np.uint64
    )
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    within = owner[:-2] == owner[2:]
    numbers, trigrams = pd.factorize(
        (points[:-2] << 42 | points[1:-1] << 21 | points[2:])[within]
    )
    owner, numbers = np.divmod(
        pd.unique(owner[2:][within] * len(trigrams) + numbers), len(trigrams)
    )
    return _splitmix64(trigrams)[numbers], np.bincount(owner, minlength=len(texts))


def _compute_minhash_buckets(
    trigrams: np.ndarray, sizes: np.ndarray, n_bands: int, band_length: int
) -> np.ndarray:
    """Each text's MinHash bucket, band after band."""
    multipliers = (
        _splitmix64(np.arange(1, n_bands * band_length + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    keys = (trigrams >> 32).astype(np.uint32)
    starts = np.cumsum(sizes) - sizes
    buckets = np.repeat(
        np.arange(n_bands, dtype=np.uint64)[:, None] << 32, len(sizes), axis=1
    )
    for number, multiplier in enumerate(multipliers):
        band = number // band_length
        buckets[band] = _splitmix64(
            buckets[band] + np.minimum.reduceat(keys * multiplier, starts)
        )
    return buckets.ravel()


def _build_parity_bitmaps(
    trigrams: np.ndarray, sizes: np.ndarray, n_words: int
) -> np.ndarray:
    """A row of 64-bit words per text, in which each of its trigrams has flipped one bit."""
    maps = np.zeros(len(sizes) * n_words, np.uint64)
    words = np.repeat(np.arange(len(sizes)) * n_words, sizes) + (
        (trigrams >> 6) % n_words
    ).astype(np.int64)
    np.bitwise_xor.at(maps, words, np.uint64(1) << (trigrams & 63))
    return maps.reshape(-1, n_words)


def _split_large_buckets(
    buckets: np.ndarray, text_ids: np.ndarray, n_chunks: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of each membership, once each two chunks of a crowded bucket are a bucket of their own."""
    texts = np.arange(len(buckets)) % len(text_ids)
    counts = n_chunks.reindex(buckets.view(np.int64), fill_value=0).to_numpy()
    copies = np.repeat(np.arange(len(buckets)), counts)
    own = _splitmix64(text_ids.view(np.uint64))[texts[copies]] % counts[copies].astype(
        np.uint64
    )
    other = (np.arange(len(copies)) - (np.cumsum(counts) - counts)[copies]).astype(
        np.uint64
    )
    tiles = _splitmix64(
        buckets[copies] + (np.minimum(own, other) << 32 | np.maximum(own, other))
    )
    whole, meets = counts == 0, own != other
    return np.concatenate([buckets[whole], tiles[meets]]), np.concatenate(
        [texts[whole], texts[copies][meets]]
    )


def list_buckets(
    batches: Iterator[pa.RecordBatch], n_bands: int, band_length: int
) -> Iterator[pa.RecordBatch]:
    """A row for each band of each text, with its bucket."""
    for batch in batches:
        buckets = _compute_minhash_buckets(
            *_hash_trigram_sets(batch["text"].to_pylist()), n_bands, band_length
        )
        yield pa.record_batch({"bucket": buckets.view(np.int64)})


def sketch_texts(
    batches: Iterator[pa.RecordBatch],
    n_bands: int,
    band_length: int,
    n_chunks: pd.Series,
    tasks: int,
) -> Iterator[pa.RecordBatch]:
    """The bucket ``members`` for texts of three characters or more, as one row per batch and receiving ``task``.

    They are laid out by byte position, so that the unused bytes of sizes and IDs compress away.
    """
    for batch in batches:
        trigrams, sizes = _hash_trigram_sets(batch["text"].to_pylist())
        sketches, is_long = (
            np.zeros(len(sizes), BUCKET_MEMBER_DTYPE),
            sizes > LONG_TEXT_THRESHOLD,
        )
        sketches["size"], sketches["text_id"] = sizes, batch["text_id"].to_numpy()
        sketches["low"], sketches["high"] = _build_parity_bitmaps(trigrams, sizes, 2).T
        wide = _build_parity_bitmaps(
            trigrams[np.repeat(is_long, sizes)], sizes[is_long], WIDE_BITMAP_BYTES // 8
        )
        wide_row = np.cumsum(is_long) - 1

        buckets, texts = _split_large_buckets(
            _compute_minhash_buckets(trigrams, sizes, n_bands, band_length),
            sketches["text_id"],
            n_chunks,
        )
        order = np.argsort(buckets % tasks)
        buckets, texts = buckets[order], texts[order]
        members = sketches[texts]
        members["bucket"] = buckets >> 32
        receivers, starts = np.unique(buckets % tasks, return_index=True)
        packets = np.split(
            members.view(np.uint8).reshape(-1, BUCKET_MEMBER_DTYPE.itemsize), starts[1:]
        )
        yield pa.record_batch(
            {
                "task": receivers.astype(np.int32),
                "members": [packet.T.tobytes() for packet in packets],
                "wide_maps": [
                    wide[wide_row[sent[is_long[sent]]]].tobytes()
                    for sent in np.split(texts, starts[1:])
                ],
            }
        )


def _iter_candidate_pairs(
    members: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of each two members of a bucket whose parity maps are close enough for the first one's size.

    With the largest buckets in front, all mates that lie a given distance apart are compared in one step.
    """
    order = np.argsort(members["bucket"])
    sizes = np.unique(members["bucket"], return_counts=True)[1]
    sizes = np.repeat(sizes, sizes)
    order = order[np.argsort(-sizes, kind="stable")]
    bucket, size, low, high = (
        members[name][order] for name in ("bucket", "size", "low", "high")
    )
    limit = np.minimum(size * (1 - threshold) / threshold + 1, 128).astype(np.uint8)
    n_in_larger = len(sizes) - np.cumsum(np.bincount(sizes))
    for distance, end in enumerate(n_in_larger[1:-1].tolist(), start=1):
        one = slice(end - distance)
        other = slice(distance, end)
        differing = np.bitwise_count(low[one] ^ low[other]) + np.bitwise_count(
            high[one] ^ high[other]
        )
        close = np.flatnonzero(differing <= limit[one])
        close = close[bucket[close] == bucket[close + distance]]
        if len(close):
            yield order[close], order[close + distance]


def pair_members(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """From a task's rows of ``sketch_texts``, the bucket mates that may reach the threshold.

    Each trigram flips one bit of a parity map, so two maps differ in no more bits than the sets in members.
    """
    planes, wide_maps = [], []
    for batch in batches:
        planes += [
            np.frombuffer(one, np.uint8).reshape(BUCKET_MEMBER_DTYPE.itemsize, -1)
            for one in batch["members"].to_pylist()
        ]
        wide_maps += batch["wide_maps"].to_pylist()
    if not planes:
        return
    members = (
        np.ascontiguousarray(np.hstack(planes).T).view(BUCKET_MEMBER_DTYPE).ravel()
    )
    wide = np.frombuffer(b"".join(wide_maps), np.uint64).reshape(
        -1, WIDE_BITMAP_BYTES // 8
    )
    wide_row = np.cumsum(members["size"] > LONG_TEXT_THRESHOLD) - 1
    for one, other in _iter_candidate_pairs(members, threshold):
        a, b = members[one], members[other]
        differing = np.bitwise_count(a["low"] ^ b["low"]) + np.bitwise_count(
            a["high"] ^ b["high"]
        )
        differing = np.maximum(differing, np.abs(a["size"] - b["size"]))
        sizes = a["size"] + b["size"]
        long = np.minimum(a["size"], b["size"]) > LONG_TEXT_THRESHOLD
        in_wide_maps = np.bitwise_count(
            wide[wide_row[one[long]]] ^ wide[wide_row[other[long]]]
        ).sum(axis=1)
        differing[long] = np.maximum(differing[long], in_wide_maps)
        kept = differing <= sizes * ((1 - threshold) / (1 + threshold)) + 1e-6
        if kept.any():
            ids = np.sort([a["text_id"][kept], b["text_id"][kept]], axis=0)
            yield pa.record_batch(
                {"a_text_id": ids[0], "b_text_id": ids[1], "sizes": sizes[kept]}
            )

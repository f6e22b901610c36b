"""Exact top-k inner product search, implemented as a kNN join over Voronoi cells (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps the data vectors onto a sphere, and queries are normalized onto its equator. A higher inner
product then means a shorter distance (Bachrach et al., 2014), so the triangle inequality can prune the candidates for
each group of queries. Distances are used only for partitioning and pruning; scores are exact integers.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonolink.llm.batches import (
    to_list_array,
    chunk_by_size,
    sizes_to_offsets,
    from_list_array,
    broadcast_lazy_singleton,
    spans,
)
from phonolink.llm.corpus import sample_by_hash
from phonolink.runtime import create_local_table, materialize, get_shuffle_partitions

# Pivots are capped because they are broadcast and all their pairwise distances are computed.
MAX_PIVOTS = 2048
MAX_PIVOT_VALUES = 1 << 20

# Approximate number of queries, and of data vector components, that a task compares in one tile.
QUERIES_PER_TILE = 2048
VALUES_PER_TILE = 1 << 21

_SAMPLE_PER_PIVOT = 8
_CELLS_PER_STEP = 1 << 20

# Well above the rounding error of a distance on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5
_RESULT_SCHEMA = "query_id long, query_key long, vec_id long, score long"


class _SphereTransform(NamedTuple):
    dimensions: int
    largest_square: int

    @property
    def vector_type(self) -> str:
        """The narrowest SQL type that holds every data vector."""
        bits = math.isqrt(self.largest_square).bit_length()
        return f"array<{'short' if bits < 16 else 'int' if bits < 32 else 'long'}>"

    def lifted(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        points = _to_padded_matrix(vectors, self.dimensions + 1, np.float64)
        squared_norms = (points**2).sum(axis=1)
        if as_queries:
            return points / np.sqrt(np.maximum(squared_norms, 1))[:, None]
        points[:, -1] = np.sqrt(np.maximum(self.largest_square - squared_norms, 0))
        return points / math.sqrt(self.largest_square)


class _CellGroup(NamedTuple):
    """A group of neighbouring query cells, tiled as ``n_blocks`` query blocks by ``n_slices`` data slices."""

    cells: list[int]
    n_blocks: int
    n_slices: int


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Drops rows with a null ID, a null vector, or a null or non-finite component, and rows whose quantized squared
    norm would overflow 63 bits.
    """
    squared_norm_bound = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale} * double(x)) + 1, 2))"
    return embeddings.filter(
        f"vec_id IS NOT NULL AND {squared_norm_bound} < 9E18"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    n_pivots: int | None = None,
    queries_per_tile: int = QUERIES_PER_TILE,
    values_per_tile: int = VALUES_PER_TILE,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` inner products, breaking ties by smaller ID.

    Both inputs have the ``vec_id, vector`` schema produced by ``quantize_embeddings``. Rows with the query's own ID
    are excluded, and shorter vectors are zero-padded. Query rows are deduplicated, while duplicate data rows are
    ranked separately. If there are fewer than ``k`` candidates, all are returned. An empty input gives an empty result.

    ``n_pivots`` defaults to the square root of the data row count. It and the tile sizes affect only performance.
    Unclustered data defeats exact pruning; every query block is then compared with all the data, but tile sizes stay
    bounded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(queries.select("vec_id", "vector").distinct())
    query_tiles, data_tiles, sphere = _assign_tiles(
        queries, data, k, n_pivots, queries_per_tile, values_per_tile
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    tile_keys = ["group", "block", "slice"]
    return (
        query_tiles.withColumn("key", F.xxhash64("vector"))
        .groupBy(tile_keys)
        .cogroup(data_tiles.groupBy(tile_keys))
        .applyInArrow(
            lambda query_tile, data_tile: _top_k_in_tile(
                query_tile, data_tile, k, sphere
            ),
            _RESULT_SCHEMA,
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _assign_tiles(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    n_pivots: int | None,
    queries_per_tile: int,
    values_per_tile: int,
) -> tuple[DataFrame, DataFrame, _SphereTransform]:
    """Replicate query and data vectors to every tile (``group, block, slice``) that needs them."""
    spark = data.sparkSession
    data = data.select("vec_id", "vector")
    squared_norm = "aggregate(vector, 0L, (total, x) -> total + x * x)"
    n_rows, dimensions, max_squared_norm = data.selectExpr(
        "count(*)", "max(size(vector))", f"max({squared_norm})"
    ).first()
    sphere = _SphereTransform(dimensions or 1, max_squared_norm or 1)
    n_pivots = max(
        1,
        min(
            n_pivots or math.isqrt(n_rows),
            MAX_PIVOTS,
            MAX_PIVOT_VALUES // sphere.dimensions,
        ),
    )
    pivots = _choose_pivots(data, sphere, n_pivots)
    get_pivots = broadcast_lazy_singleton(spark, np.asarray, pivots)

    query_cells = materialize(
        _assign_cells(queries, sphere, get_pivots, as_queries=True)
    )
    query_cell_stats = _collect_cell_stats(query_cells)
    data_cells = materialize(
        _assign_cells(data, sphere, get_pivots, as_queries=False).drop("vector")
    )
    search_radii = _compute_search_radii(pivots, query_cell_stats, data_cells, k)
    rows_per_tile = max(
        1,
        min(
            values_per_tile // sphere.dimensions,
            -(-n_rows // get_shuffle_partitions(spark)),
        ),
    )
    groups = _group_cells(
        pivots,
        search_radii,
        query_cell_stats,
        data_cells,
        queries_per_tile,
        rows_per_tile,
    )

    cell_groups = [
        (cell, group_id)
        for group_id, group in enumerate(groups)
        for cell in group.cells
    ]
    grid_sizes = [
        (group_id, group.n_blocks, group.n_slices)
        for group_id, group in enumerate(groups)
    ]
    grids = F.broadcast(
        create_local_table(spark, grid_sizes, "group int, n_blocks int, n_slices int")
    )

    def explode_to_tiles(
        df: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            df.withColumn("salt", F.xxhash64("vec_id", F.spark_partition_id()))
            .join(grids, "group")
            .selectExpr(
                "vec_id",
                "vector",
                "int(group) AS group",
                f"int(pmod(salt, n_{salted_axis}s)) AS {salted_axis}",
                f"explode(sequence(0, n_{replicated_axis}s - 1)) AS {replicated_axis}",
            )
        )

    grouped_queries = query_cells.join(
        F.broadcast(create_local_table(spark, cell_groups, "cell int, group int")),
        "cell",
    )
    replicated_data = _replicate_to_groups(
        data, sphere, get_pivots, search_radii, groups
    )
    return (
        explode_to_tiles(grouped_queries, "block", "slice"),
        explode_to_tiles(replicated_data, "slice", "block"),
        sphere,
    )


def _to_padded_matrix(vectors: pa.Array, width: int, dtype: type) -> np.ndarray:
    """Convert vectors to a matrix with one zero-padded row per vector."""
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix.ravel()[spans(np.arange(len(vectors)) * width, np.diff(offsets))] = values
    return matrix


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _chunk_rows(n_rows: int, width: int) -> Iterator[slice]:
    return chunk_by_size(np.full(n_rows, width), _CELLS_PER_STEP)


def _choose_pivots(
    data: DataFrame, sphere: _SphereTransform, n_pivots: int
) -> np.ndarray:
    """Return the centroids from a few k-means iterations on a bounded sample."""
    sample = sample_by_hash(data, "vec_id", _SAMPLE_PER_PIVOT * n_pivots).toArrow()
    points = sphere.lifted(sample["vector"].combine_chunks(), as_queries=False)
    if not len(points):
        return np.zeros((1, sphere.dimensions + 1))
    pivots = points[:n_pivots]
    for _ in range(3):
        nearest = [
            _pairwise_distances(points[rows], pivots).argmin(axis=1)
            for rows in _chunk_rows(len(points), len(pivots))
        ]
        _, cells, sizes = np.unique(
            np.concatenate(nearest), return_inverse=True, return_counts=True
        )
        pivots = (
            np.add.reduceat(points[np.argsort(cells)], sizes_to_offsets(sizes)[:-1])
            / sizes[:, None]
        )
    return pivots


def _iter_pivot_distances(
    batches: Iterator[pa.RecordBatch],
    sphere: _SphereTransform,
    pivots: np.ndarray,
    as_queries: bool,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of rows together with their distances to all pivots."""
    for batch in batches:
        for rows in _chunk_rows(batch.num_rows, max(pivots.shape)):
            yield batch[rows], _pairwise_distances(
                sphere.lifted(batch["vector"][rows], as_queries), pivots
            )


def _assign_cells(
    df: DataFrame,
    sphere: _SphereTransform,
    get_pivots: Callable[[], np.ndarray],
    as_queries: bool,
) -> DataFrame:
    """Add each vector's nearest pivot as ``cell`` and the distance to that pivot as ``distance``."""

    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, distances in _iter_pivot_distances(
            batches, sphere, get_pivots(), as_queries
        ):
            batch = batch.append_column(
                "cell", pa.array(distances.argmin(axis=1), pa.int32())
            )
            yield batch.append_column("distance", pa.array(distances.min(axis=1)))

    # Components beyond the data's dimensionality do not contribute to any score.
    truncated = df.select(
        "vec_id", F.slice("vector", 1, sphere.dimensions).alias("vector")
    )
    return truncated.mapInArrow(
        assign_nearest_pivot,
        "vec_id long, vector array<long>, cell int, distance double",
    )


def _collect_cell_stats(df: DataFrame) -> pa.Table:
    return (
        df.groupBy("cell")
        .agg(F.count("*").alias("n_rows"), F.max("distance").alias("radius"))
        .toArrow()
    )


def _compute_search_radii(
    pivots: np.ndarray, query_cell_stats: pa.Table, data_cells: DataFrame, k: int
) -> np.ndarray:
    """Return, for each cell, an upper bound on the distance from its pivot to any top-k result of its queries.

    Each data cell is summarized by the ``k + 1`` IDs nearest its pivot; the extra one is needed because a query
    excludes its own ID. If ``k + 1`` of all these IDs lie within some distance of a query cell's pivot, they lie
    within that distance plus the cell's radius of each of its queries.
    """
    distance_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy("distance", "vec_id")
    )
    nearest = (
        data_cells.withColumn("place", distance_rank)
        .filter(F.col("place") <= k + 1)
        .toArrow()
    )
    nearest = nearest.take(
        np.unique(nearest["vec_id"].to_numpy(), return_index=True)[1]
    )
    data_cell_ids = nearest["cell"].to_numpy()
    pivot_distances = nearest["distance"].to_numpy()
    search_radii = np.full(len(pivots), np.inf)
    if len(nearest) > k:
        for cell, radius in zip(
            query_cell_stats["cell"].to_pylist(), query_cell_stats["radius"].to_pylist()
        ):
            upper_bounds = (
                _pairwise_distances(pivots[[cell]], pivots)[0, data_cell_ids]
                + pivot_distances
            )
            search_radii[cell] = (
                np.partition(upper_bounds, k)[k] + 2 * radius + _DISTANCE_TOLERANCE
            )
    return search_radii


def _group_cells(
    pivots: np.ndarray,
    search_radii: np.ndarray,
    query_cell_stats: pa.Table,
    data_cells: DataFrame,
    queries_per_tile: int,
    rows_per_tile: int,
) -> list[_CellGroup]:
    """Greedily group the query cells nearest to a seed cell, since nearby cells share most of their candidates."""
    data_cell_ids, n_rows, cell_radii = (
        column.to_numpy() for column in _collect_cell_stats(data_cells).columns
    )
    pending = dict(
        zip(
            query_cell_stats["cell"].to_pylist(), query_cell_stats["n_rows"].to_pylist()
        )
    )
    groups = []
    while pending:
        cells = np.array(sorted(pending))
        cells = cells[
            np.argsort(_pairwise_distances(pivots[cells[:1]], pivots[cells])[0])
        ]
        cells = cells[
            next(
                chunk_by_size(
                    np.array([pending[cell] for cell in cells]), queries_per_tile
                )
            )
        ].tolist()
        n_queries = sum(pending.pop(cell) for cell in cells)
        is_in_range = (
            _pairwise_distances(pivots[cells], pivots[data_cell_ids]) - cell_radii
            <= search_radii[cells, None]
        )
        n_candidates = int(n_rows[is_in_range.any(axis=0)].sum())
        groups.append(
            _CellGroup(
                cells,
                -(-n_queries // queries_per_tile),
                max(1, -(-n_candidates // rows_per_tile)),
            )
        )
    return groups


def _replicate_to_groups(
    data: DataFrame,
    sphere: _SphereTransform,
    get_pivots: Callable[[], np.ndarray],
    search_radii: np.ndarray,
    groups: list[_CellGroup],
) -> DataFrame:
    """Downcast each vector and replicate it to every ``group`` that has a cell whose search radius covers it."""
    cells = np.array([cell for group in groups for cell in group.cells], np.int64)
    group_starts = sizes_to_offsets([len(group.cells) for group in groups])[:-1]

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, distances in _iter_pivot_distances(
            batches, sphere, get_pivots()[cells], as_queries=False
        ):
            is_in_range = np.logical_or.reduceat(
                distances <= search_radii[cells], group_starts, axis=1
            )
            group_ids = to_list_array(
                np.nonzero(is_in_range)[1].astype(np.int32),
                sizes_to_offsets(is_in_range.sum(axis=1)),
            )
            yield batch.append_column("groups", group_ids)

    downcast = data.withColumn("vector", F.col("vector").cast(sphere.vector_type))
    with_groups = downcast.mapInArrow(
        assign_groups, f"vec_id long, vector {sphere.vector_type}, groups array<int>"
    )
    return with_groups.select("vec_id", "vector", F.explode("groups").alias("group"))


def _select_exact_dtype(squared_norm_product: float) -> tuple[type, float]:
    """Return the fastest dtype that computes the inner products exactly, and a sentinel below any score.

    No partial sum of an inner product exceeds the product of the norms. Integers are exact up to 2 ** 24 in float32
    and 2 ** 53 in float64.
    """
    if squared_norm_product < 2.0**104:
        return (np.float32 if squared_norm_product < 2.0**46 else np.float64), -np.inf
    return np.int64, np.iinfo(np.int64).min


def _top_k_in_tile(
    queries: pa.Table, data: pa.Table, k: int, sphere: _SphereTransform
) -> pa.Table:
    """Return the top ``k`` candidates for each query within one tile."""
    data = data.sort_by("vec_id")
    query_matrix = _to_padded_matrix(
        queries["vector"].combine_chunks(), sphere.dimensions, np.int64
    )
    dtype, sentinel = _select_exact_dtype(
        (query_matrix.astype(float) ** 2).sum(axis=1).max(initial=0)
        * sphere.largest_square
    )
    query_matrix = query_matrix.astype(dtype)
    data_matrix = _to_padded_matrix(
        data["vector"].combine_chunks(), sphere.dimensions, dtype
    )
    query_ids = queries["vec_id"].to_numpy()
    keys = queries["key"].to_numpy()
    vec_ids = data["vec_id"].to_numpy()
    self_match_starts = np.searchsorted(vec_ids, query_ids)
    n_self_matches = np.searchsorted(vec_ids, query_ids, "right") - self_match_starts

    results = [np.empty((4, 0), np.int64)]
    k = min(k, len(vec_ids))
    for rows in _chunk_rows(len(query_ids) if k else 0, len(vec_ids)):
        scores = query_matrix[rows] @ data_matrix.T
        query_indices = np.arange(len(scores))
        scores[
            np.repeat(query_indices, n_self_matches[rows]),
            spans(self_match_starts[rows], n_self_matches[rows]),
        ] = sentinel
        for _ in range(k):
            # The data is sorted by ID, so argmax breaks ties by smallest ID.
            best_indices = scores.argmax(axis=1)
            best_scores = scores[query_indices, best_indices]
            scores[query_indices, best_indices] = sentinel
            is_valid = best_scores > sentinel
            columns = query_ids[rows], keys[rows], vec_ids[best_indices], best_scores
            results.append(
                np.stack([column[is_valid].astype(np.int64) for column in columns])
            )
    return pa.table(
        list(np.concatenate(results, axis=1)),
        ["query_id", "query_key", "vec_id", "score"],
    )

import math

import numpy as np
import pytest

from phonolink.llm import voronoi_search
from phonolink.llm.voronoi_search import quantize_embeddings, top_k_join
from phonolink.runtime import create_local_table
from tests.llm.helpers import sort_rows


def create_vectors_df(spark, rows):
    return create_local_table(
        spark, rows, "vec_id long, vector array<long>"
    ).selectExpr("*", "1 AS cell", "2 AS score")


def brute_force_top_k(queries, data, k):
    for query_id, query in {(query_id, tuple(query)) for query_id, query in queries}:
        candidates = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        )


def generate_clustered_vectors(n_rows, stddev):
    rng = np.random.default_rng(3)
    centroids = rng.normal(0, 1, (12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return list(
        enumerate(
            rng.normal(centroids[rng.integers(0, 12, n_rows)], stddev)
            .astype(int)
            .tolist()
        )
    )


@pytest.mark.parametrize("spread", [10, 2000])
def test_top_k_join_matches_brute_force_with_small_tiles(spark, spread):
    data = generate_clustered_vectors(900, spread)
    result_df = top_k_join(
        create_vectors_df(spark, data[::9]),
        create_vectors_df(spark, data),
        5,
        queries_per_tile=12,
        values_per_tile=2400,
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(data[::9], data, 5)
    )


def test_clustered_data_is_replicated_only_to_relevant_query_groups(spark):
    data = generate_clustered_vectors(900, 10)
    queries_df, replicated_df, _ = voronoi_search._assign_tiles(
        create_vectors_df(spark, data[::9]),
        create_vectors_df(spark, data),
        5,
        60,
        12,
        2400,
    )
    assert (
        replicated_df.count()
        < len(data) * queries_df.select("group").distinct().count() / 4
    )


def test_handles_ties_duplicates_zero_vectors_repeated_ids_and_mixed_dimensions(spark):
    data = [(vec_id, [5, 5]) for vec_id in range(100, 400)]
    data += [
        (1, [0, 0]),
        (2, []),
        (3, [-7, 2, 9]),
        (4, [6, 6]),
        (4, [6, 6]),
        (5, [9]),
        (5, [-9, 1]),
        (6, [2**31, 1]),
    ]
    queries = [*data[::7], *data[-8:], (7, [2**31 - 1, 3, 1, 8])]
    result_df = top_k_join(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, data),
        4,
        queries_per_tile=16,
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(queries, data, 4)
    )


@pytest.mark.parametrize("largest", [2_896, 2**12 + 1, 2**15, 2**27 + 1])
def test_scores_remain_exact_at_dtype_boundaries(spark, largest):
    data = [(vec_id, [largest, vec_id % 7 - 3]) for vec_id in range(20)] + [
        (20, [-largest, 1])
    ]
    result_df = top_k_join(
        create_vectors_df(spark, data[::2]), create_vectors_df(spark, data), 5
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(data[::2], data, 5)
    )


def test_handles_few_or_no_candidates(spark):
    vectors_df = create_vectors_df(spark, [(1, [1, 2]), (2, [3, 4])])
    assert sort_rows(top_k_join(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, 11),
        (2, 1, 1, 11),
    ]
    assert (
        top_k_join(vectors_df, vectors_df.limit(0)).collect()
        == top_k_join(vectors_df.limit(0), vectors_df).collect()
        == []
    )


def test_quantization_floors_values_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = create_local_table(
        spark, [*rows, (6, [1e30]), (7, [])], "vec_id long, embedding array<float>"
    )
    assert sort_rows(quantize_embeddings(embeddings_df).collect()) == [
        (1, [128, -1]),
        (7, []),
    ]

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

import phonolink
from phonolink.model import ATTRIBUTES
from phonolink.operators import clustering, graphs
from phonolink.operators.encoding import sign_usable
from phonolink.operators.records import union_owners
from phonolink.operators.skew import ROWS_PER_TASK
from phonolink.operators.tolerant import explode_blocking_keys
from phonolink.queries.inputs import read_left_and_right
from phonolink.runtime import create_local_table
from tests.plain import collect_multiset, create_persons_df
from tests.statements import assert_matches_sql


@pytest.mark.parametrize(
    "kind, rows_per_task", [("long", 0), ("string", 40), ("long", ROWS_PER_TASK)]
)
def test_connected_components_of_long_chains_stars_and_cycles(
    spark, kind, rows_per_task
):
    numbers = random.Random(7).sample(range(-(2**61), 2**61), 600)
    nodes = numbers if kind == "long" else [f"x\0{number}" for number in numbers]
    chain = nodes[:200]
    star = nodes[200:580]
    cycle = nodes[580:597]
    pair = nodes[597:599]
    singleton = nodes[599:]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        *pairwise(cycle + cycle[:1]),
        pair,
        pair,
        singleton * 2,
    ]

    components = defaultdict(list)
    labels_df = graphs.find_connected_components(
        create_local_table(spark, edges, f"src {kind}, dst {kind}"), rows_per_task
    )
    for node, component in labels_df.collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, cycle, pair, singleton))
    )
    assert all(component in members for component, members in components.items())


@pytest.mark.parametrize("rows_per_task", [3, ROWS_PER_TASK])
def test_bfs_uses_shortest_paths_in_task_local_and_join_modes(spark, rows_per_task):
    edges_by_root = {
        10: [(10, 11), (11, 12), (12, 13), (13, 14), (11, 13), (14, 10)],
        20: [(20, 21), (20, 22), (21, 22), (22, 21)],
        30: [(30, 31), (31, 32)],
    }
    rows = [
        (root, root, *edge) for root, edges in edges_by_root.items() for edge in edges
    ]
    edges_df = create_local_table(
        spark, rows, "component long, root long, src long, dst long"
    )
    assert dict(graphs.compute_bfs_depths(edges_df, rows_per_task).collect()) == {
        10: 3,
        20: 1,
        30: 2,
    }


def generate_record_chain(length):
    """Yield records that differ from adjacent records in one attribute and from all others in at least two."""
    letters = ["A"] * 6
    for step in range(length):
        yield " ".join(letters)
        letters[step % 6] = chr(ord(letters[step % 6]) + 1)


def test_long_chain_forms_one_cluster_and_unlinked_duplicates_stay_separate(spark):
    chain = list(generate_record_chain(120))
    left_df = create_persons_df(spark, [*chain[::2], "1 1 1 1 1 1", "1 1 1 1 1 1"])
    right_df = create_persons_df(spark, chain[1::2])
    clusters_df = clustering.person_clusters(left_df, right_df).select(
        "cluster_row_no", "cluster_size"
    )
    assert collect_multiset(clusters_df) == Counter(
        {(0, 120): 120, (60, 1): 1, (61, 1): 1}
    )
    assert collect_multiset(clustering.find_chained_clusters(left_df, right_df)) == {
        (0, 120, 119, 119, 0): 1
    }


def test_clustering_keyed_digests_matches_clustering_plaintext(spark, small_dir):
    # The secret is a dummy test value.
    plaintext_dfs = read_left_and_right(spark, small_dir)
    published_dfs = [
        phonolink.encode_dataset(df, "ncid", 30, ATTRIBUTES, secret="made-up")
        for df in plaintext_dfs
    ]
    signatures_df = sign_usable(union_owners(dict(zip("ab", plaintext_dfs))))
    actual = collect_multiset(phonolink.cluster_published(*published_dfs, "ncid"))
    assert actual == collect_multiset(
        clustering.resolve_persons_by_block(
            explode_blocking_keys(signatures_df, len(ATTRIBUTES))
        )
    )
    assert any(
        person_id.startswith("a:")
        for owner_code, _, person_id in actual
        if owner_code == "b"
    )


def test_clusters_match_sql_when_all_components_exceed_task_limit(spark, odd_dir):
    clusters_df = clustering.person_clusters(
        *read_left_and_right(spark, odd_dir), rows_per_task=0
    )
    assert_matches_sql(clusters_df, "person_clusters", odd_dir)

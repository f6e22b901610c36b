"""Connected components and breadth-first search (BFS) depths for link graphs of any diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.operators import kernels
from phonolink.operators.records import union_all
from phonolink.operators.skew import (
    ROWS_PER_TASK,
    apply_to_small_groups,
    skew_safe_lookup,
)
from phonolink.runtime import materialize, release_materialized

_DEPTH_SCHEMA = "component long, hops int"

# Limits the number of earlier frontiers that each BFS step anti-joins against.
_HOPS_PER_ITERATION = 32


def find_connected_components(
    edges: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for each endpoint of the undirected edges ``src, dst``.

    Each component is identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    lowest random rank, which leaves at most three quarters of the nodes on average and resolves a star of any
    size immediately. Contraction repeats until the remaining edges fit in a single task.
    """
    levels = []
    while True:
        representatives = materialize(_find_representatives(edges, salt=len(levels)))
        finer_level = edges
        edges = materialize(_contract_edges(edges, representatives))
        if levels:
            release_materialized(finer_level)
        levels.append(representatives)
        n_edges = edges.count()
        if n_edges <= rows_per_task:
            break
    if n_edges:
        levels.append(
            edges.groupBy().applyInPandas(
                kernels.label_components, representatives.schema
            )
        )

    labels = levels.pop()
    while levels:
        finer_level, coarser_level = levels.pop(), labels
        labels = skew_safe_lookup(
            finer_level,
            coarser_level.toDF("component", "merged"),
            ["component"],
            "left",
        ).select("node", F.coalesce("merged", "component").alias("component"))
        if levels:
            labels = materialize(labels)
            release_materialized(finer_level, coarser_level)
    return labels


def _find_representatives(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to the node with the lowest salted hash among itself and its neighbours."""
    min_endpoint = F.expr(
        f"IF(xxhash64({salt}, src) <= xxhash64({salt}, dst), src, dst)"
    )
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(salt), "offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = skew_safe_lookup(
            edges, representatives.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    endpoint_exprs = [
        "least(src_leader, dst_leader) AS src",
        "greatest(src_leader, dst_leader) AS dst",
    ]
    return (
        edges.where("src_leader <> dst_leader").selectExpr(*endpoint_exprs).distinct()
    )


def compute_bfs_depths(
    edges: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``component, hops``, the maximum BFS depth from each component's ``root`` along edges ``src -> dst``.

    Components too large for one task are traversed with joins, one hop at a time. Visited nodes are
    periodically contracted into the root, and the remaining graph is processed in a single task once it fits.
    """
    edges = materialize(
        edges.where("dst <> root").select("component", "root", "src", "dst")
    )
    hops = 0
    depth_dfs = []
    while True:
        depths, oversized = apply_to_small_groups(
            edges, "component", kernels.count_hops, _DEPTH_SCHEMA, rows_per_task
        )
        depth_dfs.append(depths.selectExpr("component", f"hops + {hops} AS hops"))
        frontiers = [] if oversized is None else _expand_frontiers(oversized)
        for frontier in frontiers:
            hops += 1
            depth_dfs.append(frontier.selectExpr("component", f"{hops} AS hops"))
        max_depths = (
            union_all(depth_dfs).groupBy("component").agg(F.max("hops").alias("hops"))
        )
        if not frontiers:
            return max_depths
        depth_dfs = [materialize(max_depths)]
        remaining_edges = skew_safe_lookup(
            oversized, union_all(frontiers).select("dst"), ["dst"], "left_anti"
        )
        flagged_edges = skew_safe_lookup(
            remaining_edges,
            frontiers[-1].selectExpr("dst AS src", "true AS merged"),
            ["src"],
            "left",
        )
        contracted_edges = flagged_edges.selectExpr(
            "component", "root", "IF(merged, root, src) AS src", "dst"
        )
        previous_edges = edges
        edges = materialize(contracted_edges)
        release_materialized(previous_edges, *frontiers)


def _expand_frontiers(edges: DataFrame) -> list[DataFrame]:
    """Return successive BFS frontiers, each holding the ``dst`` nodes first reached at that hop.

    Stops once a quarter of the edges have led to new nodes, after ``_HOPS_PER_ITERATION`` hops, or when
    no new nodes are reached.
    """
    frontiers = []
    out_edges = edges.where("src = root")
    edge_budget = edges.count() / 4
    while edge_budget > 0 and len(frontiers) < _HOPS_PER_ITERATION:
        neighbours = out_edges.groupBy("component", "dst").count()
        frontier = materialize(
            neighbours.join(union_all(frontiers), "dst", "left_anti")
            if frontiers
            else neighbours
        )
        n_in_edges = frontier.agg(F.sum("count")).first()[0]
        if not n_in_edges:
            break
        frontiers.append(frontier)
        out_edges = skew_safe_lookup(
            edges, frontier.selectExpr("dst AS src"), ["src"], "left_semi"
        )
        edge_budget = edge_budget - n_in_edges
    return frontiers

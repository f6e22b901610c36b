"""Entity resolution: assign one identity to each connected component of linked records.

Graph nodes are signatures rather than records, and each block is a star centred on its first member rather
than a clique. Duplicate records therefore add no edges, and frequent codes cause no pair explosion.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, has_real_id, is_present
from phonolink.functions.phonetic import (
    CODE_LENGTH,
    MISSING_CODE,
    agreement_mask,
    integer_code_columns,
)
from phonolink.model import ATTRIBUTES, ID, ROW_NO
from phonolink.operators import kernels
from phonolink.operators.encoding import sign_rows_with_valid_id
from phonolink.operators.graphs import find_connected_components, compute_bfs_depths
from phonolink.operators.lanes import (
    KEYS_PER_TASK,
    repartition_by_key,
    plan_partition_keys,
    set_bit_positions,
    estimate_skew,
    explode_partition_keys,
)
from phonolink.operators.linking import (
    resolve_link_attributes,
    group_by_signature,
    union_signed_rows,
)
from phonolink.operators.records import unpivot_attributes, union_owners
from phonolink.operators.skew import ROWS_PER_TASK, skew_safe_lookup, probe_sample
from phonolink.operators.tolerant import (
    find_block_members,
    select_published_cells,
    explode_blocking_keys,
    explode_cell_blocks,
)
from phonolink.runtime import materialize, release_materialized, num_tasks_for_limit

_NODE_ID_SQL = f"concat_ws(':', owner_code, {ID}) AS node"


class _SignatureGraph(NamedTuple):
    """A link graph over signature groups.

    Attributes:
        nodes: All signature groups, each with a ``node`` ID.
        chained: The nodes that have a neighbour, each with its ``component``.
        members: The block memberships of the nodes.
    """

    nodes: DataFrame
    chained: DataFrame
    members: DataFrame


def _build_signature_graph(
    groups: DataFrame, n_attributes: int, rows_per_task: int
) -> _SignatureGraph:
    nodes = materialize(groups.withColumn("node", F.monotonically_increasing_id()))
    members = materialize(
        find_block_members(nodes, n_attributes, anchor=F.min("node")).select(
            "node", "anchor", "left_out", "near_b"
        )
    )
    edges = members.filter("node <> anchor").selectExpr("node AS src", "anchor AS dst")
    return _SignatureGraph(
        nodes,
        materialize(
            nodes.join(find_connected_components(edges, rows_per_task), "node")
        ),
        members,
    )


def _map_signatures_to_clusters(
    graph: _SignatureGraph, size: str, is_linked: str
) -> DataFrame:
    """Map each signature that has a neighbour or satisfies ``is_linked`` to its cluster's ``first_row_no`` and ``size``."""
    clusters = graph.chained.groupBy("component").agg(
        F.min("a_row_no").alias("first"), F.expr(f"sum({size}) AS size")
    )
    connected = skew_safe_lookup(graph.chained, clusters, ["component"]).select(
        "signature", "first", "size"
    )
    combined = connected.union(
        graph.nodes.filter(is_linked).selectExpr("signature", "a_row_no", size)
    )
    return combined.groupBy("signature").agg(
        F.min("first").alias("first_row_no"), F.max("size").alias("size")
    )


def person_clusters(
    left: DataFrame,
    right: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each usable record with the smallest member and the size of its cluster.

    Records of different owners are linked if they differ in at most one attribute. Records of the same
    owner are never linked directly, so duplicates with no match at the other owner remain singletons.
    """
    rows = union_signed_rows(left, right, attributes)
    graph = _build_signature_graph(
        group_by_signature(rows), len(attributes), rows_per_task
    )
    cluster_lookup = _map_signatures_to_clusters(
        graph, size="n_a + n_b", is_linked="n_a > 0 AND n_b > 0"
    )
    return skew_safe_lookup(rows, cluster_lookup, ["signature"], "left").selectExpr(
        "owner_code",
        ROW_NO,
        "IF(size IS NULL, owner_code, 'a') AS cluster_owner",
        f"coalesce(first_row_no, {ROW_NO}) AS cluster_row_no",
        "coalesce(size, 1) AS cluster_size",
    )


def find_chained_clusters(
    left: DataFrame,
    right: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Find the clusters with a member three or more links away from the root (the first left record).

    These have probably merged different people through transitive links. ``min_agree`` is the lowest number
    of attributes on which a member agrees with the root.
    """
    n_attributes = len(attributes)
    _, connected, members = _build_signature_graph(
        group_by_signature(union_signed_rows(left, right, attributes)),
        n_attributes,
        rows_per_task,
    )
    # Skip components with only two signatures: all their records are within two links of the root.
    roots = (
        connected.groupBy("component")
        .agg(
            F.min_by(F.struct("node", "signature"), "a_row_no").alias("first"),
            F.count("*").alias("n_signatures"),
        )
        .filter("n_signatures > 2")
        .selectExpr(
            "component", "first.node AS root_node", "first.signature AS root_signature"
        )
    )
    candidates = materialize(skew_safe_lookup(connected, roots, ["component"]))
    candidate_members = members.join(
        candidates.select("node", "component", "root_node", "n_a", "n_b"), "node"
    )

    clusters = candidates.groupBy("component").agg(
        F.min("a_row_no").alias("root_row_no"),
        F.sum(F.col("n_a") + F.col("n_b")).alias("cluster_size"),
        F.sum(F.col("n_a") * F.col("n_b")).alias("exact_links"),
        F.min(
            F.bit_count(agreement_mask("signature", "root_signature", n_attributes))
        ).alias("min_agree"),
    )
    near_links = candidate_members.groupBy("component").agg(
        F.sum(F.col("n_a") * F.col("near_b")).alias("near_links")
    )
    depths = compute_bfs_depths(
        _build_directed_edges(candidate_members, n_attributes), rows_per_task
    )
    return (
        clusters.join(near_links, "component")
        .join(depths, "component")
        .selectExpr(
            "root_row_no",
            "cluster_size",
            "exact_links + near_links AS n_links",
            "int(hops div 2) AS max_distance",
            "min_agree",
        )
        .filter("max_distance >= 3")
    )


def _build_directed_edges(members: DataFrame, n_attributes: int) -> DataFrame:
    """Build directed edges in which each link is two hops: one owner's records -> block -> the other owner's records.

    Each node ID expands into a range of IDs: one per owner, plus one per direction for each block it anchors.
    """
    ids_per_node = 2 + 2 * n_attributes
    edge_exprs = []
    for side, owner in enumerate("ab"):
        owner_node = f"node * {ids_per_node} + {side}"
        outbound_block, inbound_block = (
            f"anchor * {ids_per_node} + 2 + 2 * left_out + {direction}"
            for direction in (side, 1 - side)
        )
        edge_exprs += [
            f"struct(n_{owner} > 0 AS held, {src} AS src, {dst} AS dst)"
            for src, dst in ((owner_node, outbound_block), (inbound_block, owner_node))
        ]
    edges = members.selectExpr(
        "component",
        f"root_node * {ids_per_node} AS root",
        f"inline(array({', '.join(edge_exprs)}))",
    )
    return edges.filter("held")


def assign_persons(
    records: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Map each record of one owner to its person's first record (``person_row_no``) and record count (``n_rows``).

    Two records match if they agree on all but at most one attribute, and transitively matched records are one
    person. A record with two or more missing attributes matches nothing, not even an exact duplicate.
    """
    n_attributes = len(attributes)
    rows = sign_rows_with_valid_id(records, attributes).select(ROW_NO, "signature")
    n_present = sum(is_present(name).cast("int") for name in attributes)
    groups = (
        sign_rows_with_valid_id(
            records.filter(n_present >= n_attributes - 1), attributes
        )
        .groupBy("signature")
        .agg(F.count("*").alias("n_a"), F.min(ROW_NO).alias("a_row_no"))
    )
    # The table is linked to itself, so it acts as both owners.
    graph = _build_signature_graph(
        groups.withColumn("n_b", F.col("n_a")), n_attributes, rows_per_task
    )
    person_lookup = _map_signatures_to_clusters(graph, size="n_a", is_linked="n_a > 1")
    return skew_safe_lookup(rows, person_lookup, ["signature"], "left").selectExpr(
        ROW_NO,
        f"coalesce(first_row_no, {ROW_NO}) AS person_row_no",
        "coalesce(size, 1) AS n_rows",
    )


def build_golden_records(
    records: DataFrame, persons: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Build one record per person from ``assign_persons``, with the first member's ID and the most frequent values.

    Ties go to the value seen first. Persons with a single record bypass the aggregation.
    """
    members = records.filter(has_real_id()).join(
        persons.filter("n_rows > 1"), ROW_NO, "left"
    )
    value_cols = [F.nullif(cell(name), F.lit("")).alias(name) for name in attributes]
    singletons = members.filter("n_rows IS NULL").select(
        ROW_NO, ID, *value_cols, F.lit(1).cast("long").alias("n_rows")
    )

    duplicates = members.filter("n_rows > 1").withColumn(
        ID, F.when(F.col(ROW_NO) == F.col("person_row_no"), F.col(ID))
    )
    value_ranks = (
        unpivot_attributes(
            duplicates, [ID, *attributes], keep=["person_row_no", "n_rows", ROW_NO]
        )
        .filter(is_present("value"))
        .groupBy("person_row_no", "n_rows", "attribute", "value")
        .agg(F.struct(-F.count("*"), F.min(ROW_NO)).alias("standing"))
    )
    mode_cols = [
        F.min_by("value", F.when(F.col("attribute") == name, F.col("standing"))).alias(
            name
        )
        for name in (ID, *attributes)
    ]
    return singletons.unionByName(
        value_ranks.groupBy(F.col("person_row_no").alias(ROW_NO), "n_rows").agg(
            *mode_cols
        )
    )


def resolve_persons_by_block(members: DataFrame) -> DataFrame:
    """Return ``owner_code, ncid, person`` for each ID in a table of ``owner_code, ncid, block``.

    IDs of different owners are linked if they share a block. ``person`` is the smallest ``<owner_code>:<ncid>``
    in the connected component. Owner codes must be a single letter.
    """
    members = materialize(members.selectExpr(_NODE_ID_SQL, "block"))
    return _assign_person_ids(members.select("node"), _build_star_edges(members))


def resolve_persons_by_signature(signatures: DataFrame, n_attributes: int) -> DataFrame:
    """Like ``resolve_persons_by_block``, but for usable rows of ``owner_code, ncid, signature``.

    Each blocking key leaves out one attribute. Blocks are built within partitions, so they are neither
    materialized nor shuffled. Skewed partition keys fall back to a skew-safe join.
    """
    linkable = signatures.filter(
        f"length(replace(signature, '{MISSING_CODE}')) >= {(n_attributes - 1) * CODE_LENGTH}"
    )
    rows = linkable.selectExpr(_NODE_ID_SQL, "signature")
    masks = [(1 << n_attributes) - 1 - (1 << i) for i in range(n_attributes)]
    partition_plan = plan_partition_keys(masks, n_attributes // 2)
    skewed_keys, [n_rows] = estimate_skew(
        explode_partition_keys(probe_sample(rows), partition_plan, n_attributes)
        .groupBy("_lane")
        .count(),
        ["count"],
    )
    keyed_rows = explode_partition_keys(rows, partition_plan, n_attributes)
    partitioned = repartition_by_key(
        keyed_rows,
        num_tasks_for_limit(
            signatures.sparkSession,
            n_rows * n_attributes / len(partition_plan),
            KEYS_PER_TASK,
        ),
        skewed_keys,
    )
    blocking_cols = [
        [[f"code_{i}" for i in set_bit_positions(mask)] for mask in key_masks]
        for key_masks in partition_plan.values()
    ]
    encoded = partitioned.select(
        "node",
        F.ascii("node").alias("owner"),
        "_lane_no",
        *integer_code_columns(n_attributes),
    )
    star_edges = encoded.mapInArrow(
        partial(kernels.block_spokes, lanes=blocking_cols), "node string, anchor string"
    )
    if skewed_keys is not None:
        key_indices = [
            next(
                i
                for i, key_masks in enumerate(partition_plan.values())
                if mask in key_masks
            )
            for mask in masks
        ]
        skewed_members = explode_blocking_keys(
            keyed_rows.join(skewed_keys, "_lane", "semi"), n_attributes
        )
        star_edges = star_edges.union(
            _build_star_edges(
                skewed_members.filter(
                    F.get(F.lit(key_indices), "left_out") == F.col("_lane_no")
                )
            )
        )
    return _assign_person_ids(rows.select("node"), star_edges)


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Connect each ``node`` to the ``anchor`` (smallest member) of each of its blocks that span multiple owners."""
    blocks = members.groupBy("block").agg(
        F.min("node").alias("anchor"), F.max(F.left("node", F.lit(1))).alias("last")
    )
    star_edges = skew_safe_lookup(
        members, blocks.filter("left(anchor, 1) <> last"), ["block"]
    ).filter("node <> anchor")
    return star_edges.select("node", "anchor").distinct()


def _assign_person_ids(nodes: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Set each node's ``person`` to the smallest node in its connected component of ``star_edges``.

    A node that sorts after all anchors, as the last owner's nodes do, is replaced by edges from its other anchors
    to its smallest one (``home``). This keeps the common case, a person with one record per owner, out of the
    connected components computation.
    """
    star_edges = materialize(star_edges)
    in_anchor_range = F.col("node") <= F.lit(star_edges.agg(F.max("anchor")).first()[0])
    min_anchor = F.min("anchor")
    min_anchors = materialize(
        star_edges.groupBy("node").agg(
            min_anchor.alias("home"), (F.max("anchor") > min_anchor).alias("ties")
        )
    )
    anchor_edges = (
        skew_safe_lookup(star_edges, min_anchors.filter("ties"), ["node"])
        .filter("anchor <> home")
        .select("anchor", "home")
    )
    edges = materialize(
        min_anchors.filter(in_anchor_range)
        .select("node", "home")
        .union(anchor_edges)
        .toDF("src", "dst")
        .distinct()
    )
    labels = materialize(find_connected_components(edges))
    release_materialized(star_edges, edges)
    persons = labels.groupBy("component").agg(F.min("node").alias("person"))
    core_nodes = skew_safe_lookup(labels, persons, ["component"]).select(
        "node", "person"
    )
    pruned_nodes = skew_safe_lookup(
        min_anchors.filter(~in_anchor_range),
        core_nodes.toDF("home", "person"),
        ["home"],
        "left",
    )
    return (
        nodes.distinct()
        .join(
            core_nodes.union(pruned_nodes.selectExpr("node", "coalesce(person, home)")),
            "node",
            "left",
        )
        .selectExpr(
            "left(node, 1) AS owner_code",
            f"substr(node, 3) AS {ID}",
            "coalesce(person, node) AS person",
        )
    )


def cluster_published(
    left: DataFrame, right: DataFrame, id_col: str, on: Sequence[str] | None = None
) -> DataFrame:
    """Cluster the IDs of two published tables, as owners ``a`` and ``b``, using tolerant matching.

    This is the linker's counterpart of ``resolve_persons_by_block``. An ID with two or more missing attributes
    in every one of its rows cannot be linked and is excluded.
    """
    on = resolve_link_attributes(left, right, id_col, on)
    cells = union_owners(
        {
            "a": select_published_cells(left, id_col, on),
            "b": select_published_cells(right, id_col, on),
        }
    )
    return resolve_persons_by_block(explode_cell_blocks(cells, len(on)))


def resolve_cross_project_identities(
    link_results: DataFrame,
    owner_code: str,
    partner_codes: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each record linked in any project with its identity's smallest record, record count and owner count."""
    links = link_results.filter(
        F.col("partner_code").isin(*partner_codes)
        & has_real_id()
        & has_real_id("partner_ncid")
    )
    # The separator sorts before all other characters, so node IDs sort like (owner code, ID) pairs.
    separator = "\0"
    edges = links.select(
        F.concat_ws(separator, F.lit(owner_code), ID).alias("src"),
        F.concat_ws(separator, "partner_code", "partner_ncid").alias("dst"),
    )
    labels = materialize(find_connected_components(edges, rows_per_task))
    owner_flags = [
        F.max(F.col("node").startswith(code + separator).cast("int"))
        for code in {owner_code, *partner_codes}
    ]
    identities = labels.groupBy("component").agg(
        F.min("node").alias("first"),
        F.count("*").alias("n_records"),
        sum(owner_flags).alias("n_owners"),
    )
    record_parts = F.split("node", separator, 2)
    identity_parts = F.split("first", separator, 2)
    return skew_safe_lookup(labels, identities, ["component"]).select(
        record_parts[0].alias("owner_code"),
        record_parts[1].alias(ID),
        identity_parts[0].alias("identity_owner"),
        identity_parts[1].alias("identity_ncid"),
        "n_records",
        "n_owners",
    )

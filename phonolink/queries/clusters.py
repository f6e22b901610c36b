"""Entity resolution queries that cluster linked records into connected components."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.operators import clustering
from phonolink.operators.changes import RECORD_KEY, build_record_versions
from phonolink.operators.records import union_owners
from phonolink.plans.person_index import PersonIndex
from phonolink.queries import sql_parts as sql
from phonolink.queries.inputs import read_left_and_right, read_owner_tables
from phonolink.queries.sql_parts import expand_template
from phonolink.runtime import materialize, scratch_folder
from phonolink.sources.tables import read_table, write_table

# Connected components: label each node with its smallest reachable node. Requires ``nodes(node)`` and ``links(src, dst)``.
_COMPONENTS = """
    edges AS MATERIALIZED (SELECT src, dst FROM links UNION ALL SELECT dst, src FROM links),
    reach(node, smaller) AS (
        SELECT node, node FROM nodes
        UNION SELECT dst, smaller FROM reach JOIN edges ON src = node WHERE smaller < dst),
    components AS MATERIALIZED (SELECT node, min(smaller) AS root FROM reach GROUP BY node)"""

_CLUSTERS = f"""{sql.PERSONS_CTE},
    nodes AS (SELECT {{'owner': owner_code, 'row_no': row_no}} AS node, * FROM coded WHERE usable),
    links AS MATERIALIZED (
        SELECT {{'owner': 'a', 'row_no': a_row_no}} AS src, {{'owner': 'b', 'row_no': b_row_no}} AS dst
        FROM {sql.near_pairs("a", "b")}),
    {_COMPONENTS}"""


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records of owners a and b into connected components of fuzzy matches."""
    return clustering.person_clusters(*read_left_and_right(spark, data_dir))


PERSON_CLUSTERS_SQL = f"""
    WITH RECURSIVE {_CLUSTERS}
    SELECT node.owner AS owner_code, node.row_no AS row_no, root.owner AS cluster_owner, root.row_no AS cluster_row_no,
        count(*) OVER (PARTITION BY root) AS cluster_size
    FROM components"""


def cluster_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters where long chains of transitive fuzzy matches have merged different people."""
    return clustering.find_chained_clusters(*read_left_and_right(spark, data_dir))


CLUSTER_CHAIN_DEPTH_SQL = f"""
    WITH RECURSIVE {_CLUSTERS},
    members AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY root) AS size FROM components),
    walks(node, hops, size) AS (
        SELECT node, 0, size FROM members WHERE node = root AND size > 3
        UNION SELECT dst, hops + 1, size FROM walks JOIN edges ON src = node WHERE hops < size),
    distances AS (SELECT node, min(hops) AS distance FROM walks GROUP BY node),
    degrees AS (SELECT src AS node, count(*) AS degree FROM links GROUP BY src)
    SELECT root.row_no AS root_row_no, count(*) AS cluster_size, sum(degree)::BIGINT AS n_links,
        max(distance) AS max_distance, min({sql.n_agree("x", "y")}) AS min_agree
    FROM members m JOIN distances USING (node) JOIN nodes x USING (node) LEFT JOIN degrees USING (node)
    JOIN nodes y ON y.node = m.root
    GROUP BY root HAVING max_distance >= 3"""


def merged_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge owner a's exact and near duplicates into one golden record per person."""
    records_df = read_table(spark, data_dir, "persons_a")
    person_map_df = write_table(
        clustering.assign_persons(records_df), scratch_folder(spark, "person-map")
    )
    return clustering.build_golden_records(records_df, person_map_df)


MERGED_PERSON_RECORDS_SQL = f"""
    WITH RECURSIVE {sql.PERSONS_CTE},
    nodes AS (SELECT row_no AS node, * FROM coded WHERE owner_code = 'a' AND {sql.is_valid_id()}),
    links AS (SELECT a_row_no AS src, b_row_no AS dst FROM {sql.near_pairs("nodes", "nodes")} WHERE src < dst),
    {_COMPONENTS},
    members AS (SELECT * FROM components JOIN persons_a ON row_no = node),
    votes AS (
        SELECT root, attribute, value, count(*) AS n, min(row_no) AS seen_at
        FROM {sql.cells("members", "root, row_no")} WHERE value <> '' GROUP BY ALL),
    best AS (
        SELECT root, {expand_template("first(value ORDER BY n DESC, seen_at) FILTER (attribute = '@') AS @")}
        FROM votes GROUP BY root),
    people AS (SELECT root, arg_min(ncid, row_no) AS ncid, count(*) AS n_rows FROM members GROUP BY root)
    SELECT root AS row_no, ncid, {sql.ATTRIBUTE_LIST}, n_rows FROM people LEFT JOIN best USING (root)"""


def cross_project_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One identity per person across the owners, from all projects' linkage results together."""
    return clustering.resolve_cross_project_identities(
        read_table(spark, data_dir, "link_results"), "c", ["a", "b"]
    )


CROSS_PROJECT_IDENTITIES_SQL = f"""
    WITH RECURSIVE
    links AS (
        SELECT DISTINCT {{'owner': 'c', 'id': ncid}} AS src, {{'owner': partner_code, 'id': partner_ncid}} AS dst
        FROM link_results WHERE partner_code IN ('a', 'b') AND {sql.is_valid_id()} AND {sql.is_valid_id("partner_ncid")}),
    nodes AS (SELECT DISTINCT unnest([src, dst]) AS node FROM links),
    {_COMPONENTS}
    SELECT node.owner AS owner_code, node.id AS ncid, root.owner AS identity_owner, root.id AS identity_ncid,
        count(*) OVER (PARTITION BY root) AS n_records,
        (count(DISTINCT node.owner) OVER (PARTITION BY root))::INT AS n_owners
    FROM components"""


def update_person_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's persistent person ID before and after applying its owner's changes."""
    changes_df = read_table(spark, data_dir, "person_changes").filter(
        "owner_code IN ('a', 'b')"
    )
    versions_df = materialize(
        build_record_versions(
            union_owners(read_owner_tables(spark, data_dir)), changes_df
        )
    )
    index = PersonIndex(spark, scratch_folder(spark, "person-index"))
    index.update(versions_df.filter("before"))
    index.update(versions_df.filter("after"))
    return (
        index.read(1)
        .withColumnRenamed("person_id", "old_person_id")
        .join(index.read(2), list(RECORD_KEY), "full")
    )


def _persons_sql(rows: str) -> str:
    """Build a subquery mapping each record (``node``) of the phonetically coded ``rows`` to its cluster's smallest (``root``)."""
    return f"""(
        WITH RECURSIVE named AS (SELECT owner_code, owner_code || ':' || ncid AS row_no, {sql.ATTRIBUTE_LIST} FROM {rows}),
        lefts AS (FROM named WHERE owner_code = 'a'),
        rights AS (FROM named WHERE owner_code = 'b'),
        nodes AS (SELECT DISTINCT row_no AS node FROM named),
        links AS (SELECT a_row_no AS src, b_row_no AS dst FROM {sql.near_pairs("lefts", "rights")}),
        {_COMPONENTS}
        FROM components)"""


UPDATE_PERSON_INDEX_SQL = f"""
    WITH {sql.PERSONS_CTE}, {sql.CHANGES_CTE},
    exported AS MATERIALIZED (SELECT owner_code, ncid, {sql.ATTRIBUTE_LIST} FROM coded WHERE usable),
    changed AS MATERIALIZED (
        FROM exported ANTI JOIN latest USING (owner_code, ncid)
        UNION ALL SELECT owner_code, ncid, {expand_template(sql.code)} FROM latest WHERE is_record AND owner_code IN ('a', 'b')),
    earlier AS MATERIALIZED (SELECT node, '1:' || root AS old_person_id FROM {_persons_sql("exported")}),
    later AS MATERIALIZED (FROM {_persons_sql("changed")}),
    offers AS (SELECT old_person_id, arg_min(root, node) AS root FROM earlier JOIN later USING (node) GROUP BY 1),
    winners AS (SELECT root, min(old_person_id) AS winner FROM offers GROUP BY root)
    SELECT node[1] AS owner_code, node[3:] AS ncid, old_person_id, coalesce(winner, '2:' || root) AS person_id
    FROM earlier FULL JOIN later USING (node) LEFT JOIN winners USING (root)"""

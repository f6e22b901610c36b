"""Queries that recover each project's matched rows from an external linker's results."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.model import ATTRIBUTES, ID, ROW_INDEX, ROW_NO
from phonolink.operators import link_audits, records, recovery
from phonolink.plans import projects
from phonolink.plans.exchange import recover_from_files, recover_project
from phonolink.queries import sql_parts as sql
from phonolink.queries.inputs import (
    PROJECT,
    read_owner_tables,
    read_project_links,
    create_publisher_workspace,
)
from phonolink.queries.sql_parts import ATTRIBUTE_LIST, expand_template
from phonolink.runtime import run_concurrently, scratch_folder
from phonolink.sources.csv_files import compact_csv, has_line_breaks
from phonolink.sources.tables import read_table
from phonolink.sources.workspace import read_matches, write_links


def _read_usable_c(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.select_usable_records(
        read_table(spark, data_dir, "encoded_c"), ID, ATTRIBUTES
    )


def import_link_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the linker's results to one directory per project and return per-project counts."""
    return projects.import_link_results(
        read_table(spark, data_dir, "link_results"), scratch_folder(spark, "owner-c")
    )


IMPORT_LINK_RESULTS_SQL = f"""
    SELECT coalesce({sql.project("project_name")}, '') AS project, count(*) AS n_rows,
        count(DISTINCT ncid) FILTER ({sql.is_valid_id()}) AS n_ids,
        count(*) FILTER ('Fake Index' IN (ncid, partner_ncid)) AS n_decoy_rows
    FROM link_results GROUP BY ALL"""


def recover_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover owner c's matched rows for one project from CSV to CSV, inferring the ID column from its values."""
    workspace = create_publisher_workspace(spark, data_dir)
    write_links(read_project_links(spark, data_dir), workspace, PROJECT)
    recover_project(spark, workspace, PROJECT)
    return read_matches(spark, workspace, PROJECT)


RECOVER_MATCHES_SQL = f"""
    WITH {sql.PUBLISHED_CTE}, {sql.PROJECT_LINKS_CTE} SELECT ncid, {ATTRIBUTE_LIST} FROM c SEMI JOIN links USING (ncid)"""


def recover_from_result_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover owner c's matched rows directly from its published file and a linker's raw result file."""
    work_dir = scratch_folder(spark, "owner-c")
    dfs_by_path = {
        f"{work_dir}/published.csv": read_table(spark, data_dir, "encoded_c").drop(
            ROW_NO
        ),
        f"{work_dir}/received.csv": read_table(spark, data_dir, "link_results").select(
            "partner_ncid", ID
        ),
    }
    run_concurrently(
        spark, lambda path: compact_csv(dfs_by_path[path], path), dfs_by_path
    )
    recover_from_files(
        spark,
        *dfs_by_path,
        work_dir,
        "Received",
        multiline=any(map(has_line_breaks, dfs_by_path.values())),
    )
    return read_matches(spark, work_dir, "Received")


RECOVER_FROM_RESULT_FILE_SQL = f"WITH {sql.PUBLISHED_CTE} SELECT ncid, {ATTRIBUTE_LIST} FROM c SEMI JOIN link_results USING (ncid)"


def recover_requested_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each requested project's matches to its directory and return the status of every request."""
    requests_df, links_df = (
        read_table(spark, data_dir, name)
        for name in ("recover_requests", "link_results")
    )
    return projects.serve_requests(
        requests_df,
        _read_usable_c(spark, data_dir),
        links_df,
        scratch_folder(spark, "owner-c"),
    )


RECOVER_REQUESTED_PROJECTS_SQL = f"""
    WITH {sql.PUBLISHED_CTE},
    requests AS (SELECT request_id, {sql.project("project_name")} AS folder FROM recover_requests),
    matches AS (
        SELECT * FROM c JOIN (SELECT DISTINCT lower(project_name) AS folder, ncid FROM link_results) USING (ncid))
    SELECT request_id,
        CASE WHEN folder IS NULL THEN 'refused' WHEN count(ncid) > 0 THEN 'matched' ELSE 'empty' END AS status,
        folder,
        IF(folder IS NULL, NULL, count(ncid)) AS n_rows,
        IF(folder IS NULL, NULL, count(DISTINCT ncid)) AS n_ids
    FROM requests LEFT JOIN matches USING (folder) GROUP BY request_id, folder"""


def recover_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join owner c's usable rows to a project's links, giving one row per link and keeping unlinked rows."""
    return recovery.join_links(
        _read_usable_c(spark, data_dir), read_project_links(spark, data_dir), ID
    )


RECOVER_PER_LINK_SQL = f"""
    WITH {sql.PUBLISHED_CTE}, {sql.PROJECT_LINKS_CTE}
    SELECT c.ncid, {ATTRIBUTE_LIST}, links.ncid IS NOT NULL AS is_linked FROM c LEFT JOIN links ON c.ncid = links.ncid"""


def recover_clear_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owner a's plaintext records that are linked in a project, with the partner count for each."""
    return recovery.recover_clear_records(
        read_table(spark, data_dir, "persons_a"),
        read_project_links(spark, data_dir),
        "a",
    )


RECOVER_CLEAR_RECORDS_SQL = f"""
    WITH {sql.PROJECT_LINKS_CTE}
    SELECT p.*, count(DISTINCT l.ncid) AS n_partners FROM persons_a p JOIN links l ON l.partner_ncid = p.ncid
    WHERE partner_code = 'a' AND {sql.is_valid_id("l.ncid")} AND {sql.is_valid_id("p.ncid")} GROUP BY ALL"""


def _read_owner_b_and_links(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "persons_b"), read_project_links(
        spark, data_dir
    ).filter("partner_code = 'b'")


_LINKS_TO_B = f"""{sql.PROJECT_LINKS_CTE},
    to_b AS (SELECT partner_ncid FROM links WHERE partner_code = 'b' AND {sql.is_valid_id("partner_ncid")})"""


def keep_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi join owner b's rows to a project's links on partner ID, returning each linked row once."""
    return recovery.keep_linked(
        *_read_owner_b_and_links(spark, data_dir), ID, "partner_ncid"
    )


KEEP_LINKED_SQL = (
    f"WITH {_LINKS_TO_B} SELECT * FROM persons_b SEMI JOIN to_b ON ncid = partner_ncid"
)


def join_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join owner b's rows to a project's links on partner ID, giving one row per link and keeping unlinked rows."""
    return recovery.join_links(
        *_read_owner_b_and_links(spark, data_dir), ID, "partner_ncid"
    )


JOIN_LINKS_SQL = f"""
    WITH {_LINKS_TO_B}
    SELECT persons_b.*, partner_ncid IS NOT NULL AS is_linked FROM persons_b LEFT JOIN to_b ON ncid = partner_ncid"""


def align_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner side of all links, with the ID column renamed to match the partners' tables."""
    partners_df = read_table(spark, data_dir, "link_results").select(
        "project_name", "partner_code", "partner_ncid"
    )
    return records.align_id(partners_df, "partner_ncid", ID)


ALIGN_ID_SQL = (
    "SELECT project_name, partner_code, partner_ncid AS ncid FROM link_results"
)


def drop_decoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop decoys and rows with no ID from owner c's file."""
    return records.drop_decoys(read_table(spark, data_dir, "encoded_c"), ID)


DROP_DECOYS_SQL = "SELECT * FROM encoded_c WHERE ncid <> 'Fake Index'"


def release_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare owner c's file for release by dropping the row index and ID columns."""
    published_df = read_table(spark, data_dir, "encoded_c").withColumnRenamed(
        ROW_NO, ROW_INDEX
    )
    return records.release_columns(published_df, ID, keep_id=False)


RELEASE_COLUMNS_SQL = f"SELECT {ATTRIBUTE_LIST} FROM encoded_c"


def _read_links_and_published(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("link_results", "encoded_c")]


def verify_link_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each project's links against the owners' data and count them by finding."""
    return link_audits.verify_link_results(
        *_read_links_and_published(spark, data_dir), read_owner_tables(spark, data_dir)
    )


VERIFY_LINK_RESULTS_SQL = f"""
    WITH {sql.PERSONS_CTE}, {sql.PUBLISHED_CTE},
    partners AS (SELECT owner_code, ncid, {expand_template("sha256(@) AS @")} FROM coded WHERE usable),
    agreeing AS (SELECT c.ncid, p.owner_code, p.ncid AS partner_ncid FROM c JOIN partners p USING ({ATTRIBUTE_LIST})),
    judged AS (
        SELECT *, CASE
            WHEN (ncid <> '' AND partner_ncid <> '' AND partner_code IN ('a', 'b')) IS NOT TRUE THEN 'incomplete'
            WHEN 'Fake Index' IN (ncid, partner_ncid) THEN 'decoy'
            WHEN ncid NOT IN (SELECT ncid FROM c)
                OR NOT EXISTS (FROM partners p WHERE p.owner_code = l.partner_code AND p.ncid = l.partner_ncid)
                THEN 'unknown_id'
            WHEN EXISTS (
                FROM agreeing g
                WHERE g.ncid = l.ncid AND g.owner_code = l.partner_code AND g.partner_ncid = l.partner_ncid)
                THEN 'confirmed'
            ELSE 'disagrees' END AS finding
        FROM link_results l)
    SELECT coalesce(lower(project_name), '') AS project, finding, count(*) AS n_rows,
        count(DISTINCT [ncid, partner_code, partner_ncid]) AS n_links
    FROM judged GROUP BY ALL"""


def estimate_false_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's false links from how often the linker matched owner c's decoys, without review labels."""
    return link_audits.estimate_false_links(*_read_links_and_published(spark, data_dir))


ESTIMATE_FALSE_LINKS_SQL = f"""
    WITH links AS (
        SELECT coalesce(lower(project_name), '') AS project, ncid
        FROM link_results WHERE ncid <> '' AND {sql.is_valid_id("partner_ncid")}),
    ratio AS (
        SELECT count(*) FILTER ({sql.is_valid_id()}) / nullif(count(*) FILTER (ncid = 'Fake Index'), 0) FROM encoded_c),
    counts AS (
        SELECT project, count(*) FILTER (ncid <> 'Fake Index') AS n_links, count(*) - n_links AS n_decoy_links
        FROM links GROUP BY project)
    SELECT *, IF(n_false_estimate > n_links, 1, n_false_estimate / nullif(n_links, 0)) AS false_share,
        sqrt(n_decoy_links) * (FROM ratio) / nullif(n_links, 0) AS false_share_error
    FROM (SELECT *, n_decoy_links * (FROM ratio) AS n_false_estimate FROM counts)"""


def project_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise overlap (Jaccard similarity) of the IDs that owner c released to different projects."""
    return link_audits.project_overlap(*_read_links_and_published(spark, data_dir))


PROJECT_OVERLAP_SQL = f"""
    WITH {sql.PUBLISHED_CTE},
    released AS (
        SELECT *, count(*) OVER (PARTITION BY project) AS n_ids
        FROM (SELECT DISTINCT lower(project_name) AS project, ncid FROM link_results SEMI JOIN c USING (ncid)))
    SELECT *, n_shared / (n_ids_1 + n_ids_2 - n_shared) AS jaccard FROM (
        SELECT x.project AS project_1, y.project AS project_2, x.n_ids AS n_ids_1, y.n_ids AS n_ids_2,
            count(*) AS n_shared
        FROM released x JOIN released y ON x.ncid = y.ncid AND x.project < y.project GROUP BY ALL)"""

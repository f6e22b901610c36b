"""Queries that apply the owners' changes to encoded tables, links and linkage results."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.operators import changes as change_operators
from phonolink.operators.records import union_owners
from phonolink.plans import projects
from phonolink.plans.maintenance import EncodedTable, LinkTable
from phonolink.queries import sql_parts as sql
from phonolink.queries.inputs import read_owner_tables
from phonolink.queries.sql_parts import ATTRIBUTE_LIST, expand_template
from phonolink.runtime import materialize, scratch_folder
from phonolink.sources.tables import read_table

MERGE_BATCHES = 3


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge owner a's change batches into its encoded table in arrival order and return the updated table."""
    table = EncodedTable(spark, scratch_folder(spark, "owner-a"), "a")
    table.create(read_table(spark, data_dir, "persons_a"))
    for batch_df in change_operators.split_by_arrival_time(
        read_table(spark, data_dir, "person_changes"), MERGE_BATCHES
    ):
        table.merge(batch_df)
    return table.read()


MERGE_CHANGES_SQL = f"""
    WITH {sql.CHANGES_CTE}, own AS (SELECT * FROM latest WHERE owner_code = 'a')
    SELECT ncid, {sql.digests()}, change_id FROM own WHERE is_record
    UNION ALL SELECT ncid, {sql.digests()}, NULL FROM persons_a ANTI JOIN own USING (ncid) WHERE {sql.is_usable()}"""


def link_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added and removed by both owners' changes, after applying them to the stored link table."""
    records_df = union_owners(read_owner_tables(spark, data_dir))
    changes_df = read_table(spark, data_dir, "person_changes")
    versions_df = materialize(
        change_operators.build_record_versions(records_df, changes_df)
    )
    table = LinkTable(spark, scratch_folder(spark, "links"))
    table.add(change_operators.get_links_before_changes(versions_df))
    delta_df = materialize(change_operators.compute_link_delta(versions_df))
    table.apply(delta_df)
    return delta_df


LINK_DELTA_SQL = f"""
    WITH {sql.PERSONS_CTE}, {sql.CHANGES_CTE},
    changed AS (
        SELECT owner_code, ncid, {ATTRIBUTE_LIST} FROM coded ANTI JOIN latest USING (owner_code, ncid) WHERE usable
        UNION ALL SELECT owner_code, ncid, {expand_template(sql.code("@"))} FROM latest WHERE is_record),
    old_links AS (SELECT a.ncid AS left_id, b.ncid AS right_id FROM a JOIN b USING ({ATTRIBUTE_LIST})),
    new_links AS (
        SELECT x.ncid AS left_id, y.ncid AS right_id FROM changed x JOIN changed y USING ({ATTRIBUTE_LIST})
        WHERE x.owner_code = 'a' AND y.owner_code = 'b')
    SELECT *, 'added' AS link_change FROM (FROM new_links EXCEPT FROM old_links)
    UNION ALL SELECT *, 'removed' FROM (FROM old_links EXCEPT FROM new_links)"""


def encoded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each encoding of a changed record (SCD Type 2), for auditing past linkages."""
    return change_operators.encoded_history(
        read_table(spark, data_dir, "person_changes")
    )


ENCODED_HISTORY_SQL = f"""
    WITH {sql.CHANGES_CTE},
    states AS (SELECT *, IF(is_record, {expand_template(sql.code("@"), " || ")}, 'absent') AS state FROM changes),
    starts AS (
        SELECT * FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY owner_code, ncid ORDER BY changed_at, change_id))
    SELECT change_id, owner_code, ncid, {sql.digests()}, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY owner_code, ncid ORDER BY changed_at, change_id) AS valid_to
    FROM starts QUALIFY is_record"""


def erase_deleted_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase links to deleted records from the stored results and count the retained and erased links per project."""
    workspace = scratch_folder(spark, "owner-c")
    projects.import_link_results(read_table(spark, data_dir, "link_results"), workspace)
    return projects.erase_deleted_persons(
        read_table(spark, data_dir, "person_changes"), workspace
    )


ERASE_DELETED_PERSONS_SQL = f"""
    WITH {sql.CHANGES_CTE}
    SELECT coalesce(lower(project_name), '') AS project, count(*) - count(change_id) AS n_kept,
        count(change_id) AS n_erased, count(DISTINCT change_id) AS n_persons
    FROM link_results l
    LEFT JOIN latest ON change_kind = 'delete' AND owner_code = l.partner_code AND latest.ncid = l.partner_ncid
    GROUP BY ALL"""

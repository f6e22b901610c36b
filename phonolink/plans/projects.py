"""Batch jobs across all projects in a workspace: importing results, serving matches and erasing deleted persons."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.functions.cells import has_real_id, is_decoy
from phonolink.functions.names import (
    folder_name,
    safe_folder_name,
    project_label,
    normalize_project_name,
)
from phonolink.model import ID
from phonolink.operators.changes import get_deleted_records
from phonolink.operators.linking import build_grouped_links
from phonolink.operators.records import require_columns, union_all
from phonolink.operators.recovery import select_project_ids
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import create_local_table, materialize
from phonolink.sources.catalog import catalog
from phonolink.sources.csv_files import (
    read_csv_parts,
    overwrite_partitions,
    invalidate_table,
    write_csv,
)
from phonolink.sources.files import HadoopFiles
from phonolink.sources.workspace import (
    links_root,
    matches_root,
    project_path,
    read_workspace_table,
)

LINK_COLUMNS = ("project_name", ID, "partner_code", "partner_ncid", "linked_at")

# Quarantine partition for links with an invalid project name. It cannot collide with a project's partition.
REJECTED_FOLDER = "~refused"

_PARTNER_COLUMNS = ["partner_code", "partner_ncid"]
_PAIR_ID_COLUMNS = ["left_id", "right_id"]


def import_link_results(link_results_df: DataFrame, workspace: str) -> DataFrame:
    """Replace the linkage result of every project in ``link_results``, and count what was landed.

    Rows with a refused project name are set aside and counted under the empty string.
    """
    require_columns(link_results_df, LINK_COLUMNS, "the linker's result")
    project = normalize_project_name(F.col("project_name"))
    links_df = link_results_df.select(*LINK_COLUMNS, project.alias("project"))
    partition_col = F.coalesce(
        safe_folder_name(F.col("project")), F.lit(REJECTED_FOLDER)
    )
    counts_df = links_df.groupBy(F.coalesce("project", F.lit("")).alias("project")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.when(has_real_id(), F.col(ID))).alias("n_ids"),
        F.count_if(is_decoy() | is_decoy("partner_ncid")).alias("n_decoy_rows"),
    )
    count_rows = counts_df.collect()
    partitions = [
        REJECTED_FOLDER,
        *(folder_name(row.project) for row in count_rows if row.project),
    ]
    overwrite_partitions(
        links_df.withColumn("project", partition_col),
        links_root(workspace),
        "project",
        partitions,
    )
    return create_local_table(
        counts_df.sparkSession, count_rows, counts_df.schema.toDDL()
    )


def _read_result_headers(
    spark: SparkSession, workspace: str
) -> dict[str, tuple[str, ...]]:
    """The columns of each stored linkage result, by the name of its project's folder."""
    catalog_rows = catalog(spark, links_root(workspace)).collect()
    return {
        name.removeprefix("project="): tuple(columns) for name, columns in catalog_rows
    }


def _read_imported_links(
    spark: SparkSession, workspace: str, headers: dict[str, tuple[str, ...]]
) -> DataFrame:
    partitions = [
        partition for partition, columns in headers.items() if columns == LINK_COLUMNS
    ]
    return read_csv_parts(
        spark, links_root(workspace), [*LINK_COLUMNS, "project"]
    ).filter(F.col("project").isin(partitions))


def read_link_results(spark: SparkSession, workspace: str) -> DataFrame:
    """Read all imported links, including quarantined ones. ``project`` holds each link's partition value."""
    return _read_imported_links(
        spark, workspace, _read_result_headers(spark, workspace)
    )


def erase_deleted_persons(
    changes_df: DataFrame,
    workspace: str,
    owners: Sequence[str] | None = None,
    owner_workspaces: Sequence[str] = (),
) -> DataFrame:
    """Remove links to deleted records from the stored results and return per-project counts.

    Each result's format is detected from its header. Imported results include the partner's owner code. Results
    with ``left_id`` and ``right_id`` do not, so ``owners`` must supply both codes. If any result cannot be
    interpreted, the job fails before writing anything.

    Only results containing such links are overwritten, and erased links are never copied. The affected projects'
    matches are invalidated first, in ``workspace`` and ``owner_workspaces``, until they are recovered again.
    """
    spark = changes_df.sparkSession
    root = links_root(workspace)
    headers = _read_result_headers(spark, workspace)
    pair_partitions = [
        partition for partition, columns in headers.items() if columns != LINK_COLUMNS
    ]
    if ambiguous_partitions := [
        partition
        for partition in pair_partitions
        if not (owners and set(_PAIR_ID_COLUMNS) <= set(headers[partition]))
    ]:
        raise ValueError(
            f"cannot tell whose records the results of {ambiguous_partitions} link: name the owners of {_PAIR_ID_COLUMNS}"
        )
    deleted_df = materialize(get_deleted_records(changes_df))
    match_roots = [matches_root(path) for path in (workspace, *owner_workspaces)]
    report_df = _erase_from_imported(
        deleted_df, _read_imported_links(spark, workspace, headers), root, match_roots
    )
    return union_all(
        [
            report_df,
            *(
                _erase_from_pairs(deleted_df, root, partition, owners, match_roots)
                for partition in pair_partitions
            ),
        ]
    )


def _invalidate_matches(
    spark: SparkSession, match_roots: Sequence[str], partitions: Sequence[str]
) -> None:
    for path in filter(
        HadoopFiles(spark).exists,
        (
            f"{root}/project={partition}"
            for root in match_roots
            for partition in partitions
        ),
    ):
        invalidate_table(spark, path)


def _erase_from_imported(
    deleted_df: DataFrame, imported_df: DataFrame, root: str, match_roots: Sequence[str]
) -> DataFrame:
    delete_flags_df = deleted_df.toDF(*_PARTNER_COLUMNS).withColumn(
        "erased", F.lit(True)
    )
    links_df = skew_safe_lookup(
        imported_df, delete_flags_df, _PARTNER_COLUMNS, "left"
    ).fillna({"erased": False})
    report_df = materialize(
        links_df.groupBy(
            F.col("project").alias("folder"),
            project_label(F.col("project_name")).alias("project"),
        ).agg(
            F.count_if(~F.col("erased")).alias("n_kept"),
            F.count_if("erased").alias("n_erased"),
            F.count_distinct(
                F.when(F.col("erased"), F.struct(*_PARTNER_COLUMNS))
            ).alias("n_persons"),
        )
    )
    if affected_partitions := [
        partition
        for (partition,) in report_df.filter("n_erased > 0")
        .select("folder")
        .distinct()
        .collect()
    ]:
        _invalidate_matches(deleted_df.sparkSession, match_roots, affected_partitions)
        retained_df = links_df.filter(
            F.col("project").isin(affected_partitions) & ~F.col("erased")
        ).drop("erased")
        overwrite_partitions(retained_df, root, "project", affected_partitions)
    return report_df.drop("folder")


def _erase_from_pairs(
    deleted_df: DataFrame,
    root: str,
    partition: str,
    owners: Sequence[str],
    match_roots: Sequence[str],
) -> DataFrame:
    """Remove deleted IDs from one result. Groups are rebuilt, as their other links may depend on a deleted ID."""
    spark = deleted_df.sparkSession
    path = f"{root}/project={partition}"
    retained_df = links_df = read_workspace_table(spark, path, "linkage result")
    deleted_id_dfs = {
        id_col: deleted_df.filter(F.col("owner_code") == owner_code)
        .select(ID)
        .toDF(id_col)
        for id_col, owner_code in zip(_PAIR_ID_COLUMNS, owners)
    }
    n_persons = sum(
        skew_safe_lookup(
            links_df.select(id_col).distinct(), deleted_id_dfs[id_col], [id_col], "semi"
        ).count()
        for id_col in _PAIR_ID_COLUMNS
    )
    if "link_group" in links_df.columns:
        side_dfs = [
            skew_safe_lookup(
                links_df, deleted_id_dfs[id_col], [id_col], "anti"
            ).selectExpr(id_col, "unhex(link_group)")
            for id_col in _PAIR_ID_COLUMNS
        ]
        retained_df = build_grouped_links(
            *(side_df.toDF("id", "key") for side_df in side_dfs)
        )
    else:
        for id_col in _PAIR_ID_COLUMNS:
            retained_df = skew_safe_lookup(
                retained_df, deleted_id_dfs[id_col], [id_col], "anti"
            )
    n_rows = links_df.count()
    n_kept = retained_df.count()
    if n_persons:
        _invalidate_matches(spark, match_roots, [partition])
        write_csv(retained_df, path)
    report_row = (partition, n_kept, n_rows - n_kept, n_persons)
    return create_local_table(
        spark,
        [report_row],
        "project string, n_kept long, n_erased long, n_persons long",
    )


def serve_requests(
    requests_df: DataFrame,
    usable_df: DataFrame,
    link_results_df: DataFrame,
    workspace: str,
    run_id: str | None = None,
) -> DataFrame:
    """Write the matches of every requested project and return one response per request.

    ``usable_df`` holds the owner's published rows, excluding decoys and incomplete rows. All projects are handled
    in a single join. Every call overwrites their matches, except that a restart with the same ``run_id`` and inputs
    skips the projects the run has already completed.
    """
    spark = requests_df.sparkSession
    root = matches_root(workspace)
    fs = HadoopFiles(spark)
    normalized_requests_df = requests_df.select(
        "request_id", normalize_project_name(F.col("project_name")).alias("project")
    )
    projects = [
        project
        for (project,) in normalized_requests_df.select("project")
        .dropna()
        .distinct()
        .collect()
    ]
    run_marker = f"run-{run_id or uuid.uuid4().hex}"
    pending_projects = [
        project
        for project in projects
        if not fs.has_receipt(project_path(root, project), run_marker)
    ]

    if pending_projects or not fs.exists(root):
        linked_ids_df = (
            select_project_ids(link_results_df)
            .distinct()
            .filter(F.col("project").isin(pending_projects))
        )
        matches_df = skew_safe_lookup(usable_df, linked_ids_df, [ID]).withColumn(
            "project", safe_folder_name(F.col("project"))
        )
        overwrite_partitions(
            matches_df,
            root,
            "project",
            [folder_name(project) for project in pending_projects],
        )
    for project in pending_projects:
        fs.leave_receipt(project_path(root, project), run_marker)
    stored_matches_df = read_csv_parts(spark, root, [*usable_df.columns, "project"])
    return _build_responses(
        normalized_requests_df,
        stored_matches_df.filter(
            F.col("project").isin([folder_name(project) for project in projects])
        ),
    )


def _build_responses(requests_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    counts_df = matches_df.groupBy(F.col("project").alias("stored_as")).agg(
        F.count("*").alias("n_rows"), F.count_distinct(ID).alias("n_ids")
    )
    return requests_df.join(
        counts_df, safe_folder_name(F.col("project")) == F.col("stored_as"), "left"
    ).selectExpr(
        "request_id",
        "CASE WHEN project IS NULL THEN 'refused' WHEN n_rows > 0 THEN 'matched' ELSE 'empty' END AS status",
        "project AS folder",
        *[
            f"IF(project IS NULL, NULL, coalesce({count_col}, 0)) AS {count_col}"
            for count_col in ("n_rows", "n_ids")
        ],
    )

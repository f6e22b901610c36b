"""End-to-end record linkage between two data owners: encode, link and recover matches."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from phonolink.functions.names import check_project
from phonolink.operators.decoys import validate_noise
from phonolink.operators.linking import link, link_in_groups
from phonolink.operators.recovery import recover_matches
from phonolink.operators.tolerant import link_tolerantly
from phonolink.plans.publish import encode_file
from phonolink.runtime import run_concurrently
from phonolink.sources.csv_files import read_records
from phonolink.sources.files import HadoopFiles
from phonolink.sources.workspace import (
    encoded_path,
    links_root,
    matches_root,
    project_path,
    read_encoded,
    read_links,
    read_published,
    write_links,
    write_matches,
)

LINK_METHODS = {"pairs": link, "groups": link_in_groups, "tolerant": link_tolerantly}
MATCHES_FILE = "results.csv"


@dataclass(frozen=True)
class Owner:
    """A data owner's configuration: source CSV of person records, workspace and decoy seed."""

    source: str
    workspace: str
    seed: str | None = None
    multiline: bool = False


def link_project(
    spark: SparkSession,
    left: str,
    right: str,
    linker_workspace: str,
    project: str,
    id_col: str,
    on: Sequence[str] | None = None,
    method: str = "pairs",
    multiline: bool = False,
    compress: bool = False,
) -> None:
    """Link two owners' published tables, and nothing else of theirs, into a project's linkage result.

    ``left`` and ``right`` are workspaces, or CSV files as they were received.
    The ``method`` lists exact links as ``pairs`` or in ``groups``, or is ``tolerant`` of one disagreement.
    """
    check_project(project)
    if method not in LINK_METHODS:
        raise ValueError(
            f"the method must be one of {list(LINK_METHODS)}, not {method!r}"
        )
    published_dfs = [
        read_published(spark, location, multiline) for location in (left, right)
    ]
    write_links(
        LINK_METHODS[method](*published_dfs, id_col, on),
        linker_workspace,
        project,
        compress,
    )


def recover_project(
    spark: SparkSession,
    workspace: str,
    project: str,
    id_col: str | None = None,
    link_id_col: str | None = None,
    keep_id: bool = True,
    linker_workspace: str | None = None,
    compress: bool = False,
) -> None:
    """Replace a project's matches by the owner's published rows that its linkage result names.

    The linkage result is read from the owner's own workspace unless ``linker_workspace`` is given.
    """
    links_df = read_links(spark, linker_workspace or workspace, project)
    matches_df = recover_matches(
        read_encoded(spark, workspace), links_df, id_col, link_id_col, keep_id=keep_id
    )
    write_matches(matches_df, workspace, project, compress=compress)


def recover_from_files(
    spark: SparkSession,
    published: str,
    result: str,
    workspace: str,
    project: str,
    id_col: str | None = None,
    link_id_col: str | None = None,
    keep_id: bool = True,
    multiline: bool = False,
) -> None:
    """Read a result file received from the linker and write the owner's matched rows to a single file.

    The result only needs one column: either the ID column of the ``published`` file or ``link_id_col``. It is
    stored as the project's linkage result. Existing matches are overwritten, even if there are no new matches.
    """
    check_project(project)
    links_df = read_records(spark, result, multiline)
    matches_df = recover_matches(
        read_published(spark, published, multiline),
        links_df,
        id_col,
        link_id_col,
        keep_id=keep_id,
    )
    write_matches(matches_df, workspace, project, MATCHES_FILE)
    write_links(links_df, workspace, project)


def run_exchange(
    spark: SparkSession,
    left: Owner,
    right: Owner,
    linker_workspace: str,
    project: str,
    id_col: str,
    noise: int,
    columns: Sequence[str] | None = None,
    secret: str | None = None,
    run_id: str | None = None,
    method: str = "groups",
    compress: bool = False,
) -> None:
    """Encode both owners' files, link them, and write each owner's matches to its workspace.

    By default the links are written in groups, so the cost stays linear however many records share a join key.
    Rerunning with the same ``run_id`` and arguments resumes after the last completed stage.
    With ``compress``, all stages write gzip-compressed CSV part files.
    """
    check_project(project)
    validate_noise(noise)
    if left.workspace == right.workspace:
        raise ValueError("each owner needs a workspace of its own")
    if left.seed is not None and left.seed == right.seed:
        raise ValueError(
            "the owners must use different seeds, or they would publish the same decoys"
        )
    fs = HadoopFiles(spark)
    run_marker = f"run-{run_id or uuid.uuid4().hex}"

    def run_stage(
        output_path: str, task: Callable[[], None], input_changed: bool = False
    ) -> bool:
        """Run the task unless this run already completed it and its input is unchanged. Return whether it ran."""
        if not input_changed and fs.has_receipt(output_path, run_marker):
            return False
        task()
        fs.leave_receipt(output_path, run_marker)
        return True

    def run_encode_stage(owner: Owner) -> bool:
        args = (
            owner.source,
            owner.workspace,
            id_col,
            noise,
            columns,
            owner.seed,
            secret,
            owner.multiline,
        )
        return run_stage(
            encoded_path(owner.workspace),
            lambda: encode_file(spark, *args, compress=compress),
        )

    encode_stage_ran = any(run_concurrently(spark, run_encode_stage, [left, right]))
    workspaces = (left.workspace, right.workspace, linker_workspace)
    link_stage_ran = run_stage(
        project_path(links_root(linker_workspace), project),
        lambda: link_project(
            spark, *workspaces, project, id_col, method=method, compress=compress
        ),
        encode_stage_ran,
    )

    def run_recover_stage(owner: Owner) -> bool:
        args = (
            owner.workspace,
            project,
            id_col,
            "left_id" if owner is left else "right_id",
        )
        return run_stage(
            project_path(matches_root(owner.workspace), project),
            lambda: recover_project(
                spark, *args, linker_workspace=linker_workspace, compress=compress
            ),
            link_stage_ran,
        )

    run_concurrently(spark, run_recover_stage, [left, right])

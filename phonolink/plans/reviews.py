"""Finalize a project's linkage after clerical review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from phonolink.functions.names import check_project
from phonolink.learning.verdicts import decide_links
from phonolink.model import ATTRIBUTES
from phonolink.runtime import materialize
from phonolink.sources.csv_files import write_csv
from phonolink.sources.workspace import pending_root, project_path, write_links


def finalize_linkage(
    left_df: DataFrame,
    right_df: DataFrame,
    reviews_df: DataFrame,
    workspace: str,
    project: str,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Replace a project's linkage result by its confirmed and accepted pairs, and its clerks' list by the pending.

    Returns all pairs with their decision; see ``decide_links``.
    """
    check_project(project)
    pairs_df = materialize(decide_links(left_df, right_df, reviews_df, attributes))
    write_links(
        pairs_df.filter("decision IN ('confirmed', 'accepted')").select(
            "left_id", "right_id"
        ),
        workspace,
        project,
    )
    pending_df = pairs_df.filter("decision = 'pending'").drop("review_id", "decision")
    write_csv(pending_df, project_path(pending_root(workspace), project))
    return pairs_df

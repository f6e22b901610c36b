"""From a linkage result back to an owner's rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, has_real_id
from phonolink.functions.names import check_project, normalize_project_name
from phonolink.model import ID, ROW_INDEX
from phonolink.operators.abbreviations import (
    dictionary_encode,
    build_dictionary,
    dictionary_decode,
)
from phonolink.operators.records import (
    align_id,
    as_strings,
    drop_decoys,
    drop_incomplete,
    release_columns,
    require_columns,
)
from phonolink.operators.skew import join_pairs, skew_safe_lookup
from phonolink.operators.validation import detect_id_column


def filter_project_links(link_results: DataFrame, project: str) -> DataFrame:
    """Return the rows whose ``project_name`` matches ``project``, ignoring case."""
    return link_results.filter(F.lower("project_name") == check_project(project))


def _select_linked_ids(
    links: DataFrame, id_col: str, link_id_col: str | None
) -> DataFrame:
    """Select one real ID per link. Decoys all share an ID, so they must be dropped before any join."""
    source_col = link_id_col or id_col
    require_columns(links, [source_col], "the linkage result")
    return align_id(
        as_strings(links.select(cell(source_col))), source_col, id_col
    ).filter(has_real_id(id_col))


def keep_linked(
    encoded_df: DataFrame, links: DataFrame, id_col: str, link_id_col: str | None = None
) -> DataFrame:
    """Return each row that has at least one link, once. ``link_id_col`` names the ID in ``links`` if it differs.

    Digests make up nearly all of a row's size, so they are dictionary-encoded for the join.
    """
    linked_ids = _select_linked_ids(links, id_col, link_id_col).distinct()
    df = encoded_df.withColumn(id_col, cell(id_col).cast("string"))
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name != id_col
    ]
    if df.isStreaming or not string_cols:
        return skew_safe_lookup(df, linked_ids, [id_col], "left_semi")
    dictionary = build_dictionary(df, string_cols)
    # The optimizer would push a semi-join below the dictionary encoding. With distinct IDs, an inner join is equivalent.
    return dictionary_decode(
        skew_safe_lookup(
            dictionary_encode(df, string_cols, dictionary), linked_ids, [id_col]
        ),
        string_cols,
        dictionary,
    )


def join_links(
    encoded_df: DataFrame, links: DataFrame, id_col: str, link_id_col: str | None = None
) -> DataFrame:
    """Left join rows to their links: linked rows appear once per link and others once, flagged by ``is_linked``."""
    df = encoded_df.withColumn(id_col, cell(id_col).cast("string"))
    linked_ids = _select_linked_ids(links, id_col, link_id_col)
    linked_df = join_pairs(df, linked_ids, [id_col]).withColumn(
        "is_linked", F.lit(True)
    )
    unlinked_df = skew_safe_lookup(
        df, linked_ids.distinct(), [id_col], "left_anti"
    ).withColumn("is_linked", F.lit(False))
    return linked_df.union(unlinked_df)


def recover_matches(
    encoded_df: DataFrame,
    links: DataFrame,
    id_col: str | None = None,
    link_id_col: str | None = None,
    how: str = "semi",
    keep_id: bool = True,
) -> DataFrame:
    """Return an owner's matched rows, excluding decoys, incomplete rows and the row index.

    If ``id_col`` is omitted, the ID column is detected from the values. ``how='semi'`` returns each linked row
    once; ``how='left'`` returns every row, repeating linked rows once per link.
    """
    if how not in ("semi", "left"):
        raise ValueError(f"how must be 'semi' or 'left', not {how!r}")
    try:
        id_col = id_col or detect_id_column(encoded_df)
    except ValueError:
        # An empty table has no matches, regardless of which column is the ID.
        if keep_id and encoded_df.isEmpty():
            return encoded_df.drop(ROW_INDEX)
        raise
    require_columns(encoded_df, [id_col], "the encoded table")
    valid_df = drop_decoys(drop_incomplete(encoded_df.drop(ROW_INDEX)), id_col)
    if how == "semi":
        matched_df = keep_linked(valid_df, links, id_col, link_id_col)
    else:
        matched_df = join_links(valid_df, links, id_col, link_id_col).drop("is_linked")
    return release_columns(matched_df, id_col, keep_id)


def recover_clear_records(
    records: DataFrame, links: DataFrame, owner_code: str
) -> DataFrame:
    """Return a partner's linked plaintext records with ``n_partners``, the number of distinct IDs linked to each."""
    real_links = links.filter(
        (F.col("partner_code") == owner_code)
        & has_real_id()
        & has_real_id("partner_ncid")
    )
    partner_counts = real_links.groupBy("partner_ncid").agg(
        F.count_distinct(ID).alias("n_partners")
    )
    return skew_safe_lookup(records, align_id(partner_counts, "partner_ncid", ID), [ID])


def select_project_ids(link_results: DataFrame) -> DataFrame:
    """Select ``project`` and the ID for each link that has a valid project name and a real ID."""
    project_ids = link_results.filter(has_real_id()).select(
        normalize_project_name(F.col("project_name")).alias("project"), ID
    )
    return project_ids.filter(F.col("project").isNotNull())

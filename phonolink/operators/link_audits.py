"""Audits of an external linker's results and of the records they release."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import has_real_id, is_decoy, is_present, is_usable
from phonolink.functions.names import project_label
from phonolink.model import ATTRIBUTES, ID
from phonolink.operators.encoding import sign_usable, expand_signature_to_digests
from phonolink.operators.linking import with_fingerprint
from phonolink.operators.records import union_owners, select_usable_records
from phonolink.operators.skew import join_pairs, skew_safe_lookup
from phonolink.runtime import materialize

_LINK_KEY_COLUMNS = [ID, "partner_code", "partner_ncid"]

# Sentinel owner code that distinguishes the published table from the partners' tables.
_PUBLISHER_CODE = ""


def verify_link_results(
    link_results: DataFrame,
    published: DataFrame,
    partners: Mapping[str, DataFrame],
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Count each project's links as ``incomplete``, ``decoy``, ``unknown_id``, ``confirmed`` or ``disagrees``.

    ``partners`` maps the other owners' codes to their plaintext tables. A link is confirmed if its two IDs
    have usable rows with the same digests. Only partner rows referenced by a link are hashed.
    """
    is_incomplete = ~is_present(*_LINK_KEY_COLUMNS) | ~F.col("partner_code").isin(
        *partners
    )
    invalid_reason = F.when(is_incomplete, "incomplete").when(
        is_decoy() | is_decoy("partner_ncid"), "decoy"
    )
    valid_links = link_results.filter(invalid_reason.isNull()).select(_LINK_KEY_COLUMNS)

    referenced_ids = valid_links.selectExpr(
        "partner_code AS owner_code", f"partner_ncid AS {ID}"
    ).distinct()
    partner_signatures = (
        sign_usable(union_owners(partners), attributes)
        .select("owner_code", ID, "signature")
        .distinct()
    )
    partner_digests = expand_signature_to_digests(
        skew_safe_lookup(
            partner_signatures, referenced_ids, ["owner_code", ID], "left_semi"
        ),
        attributes,
    )
    publisher_fingerprints = with_fingerprint(
        union_owners(
            {_PUBLISHER_CODE: select_usable_records(published, ID, attributes)}
        ),
        attributes,
    )
    fingerprints = materialize(
        with_fingerprint(partner_digests, attributes).unionByName(
            publisher_fingerprints.distinct()
        )
    )
    compared_links = _compare_link_fingerprints(valid_links.distinct(), fingerprints)

    link_counts = link_results.groupBy(
        project_label(F.col("project_name")).alias("project"), *_LINK_KEY_COLUMNS
    ).count()
    finding = F.coalesce(
        invalid_reason,
        F.expr(
            "CASE WHEN agrees THEN 'confirmed' WHEN NOT agrees THEN 'disagrees' END"
        ),
    )
    return (
        skew_safe_lookup(link_counts, compared_links, _LINK_KEY_COLUMNS, "left")
        .groupBy("project", F.coalesce(finding, F.lit("unknown_id")).alias("finding"))
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_links"))
    )


def _compare_link_fingerprints(links: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return the links with both IDs in ``fingerprints``, flagged by whether the IDs share a fingerprint.

    One ID may map to a very large number of distinct rows. To avoid that fan-out for each of its links, a link
    is expanded on the side with fewer fingerprints, which are then looked up on the other side.
    """
    id_counts = fingerprints.groupBy("owner_code", ID).count()
    publisher_counts = id_counts.filter(
        F.col("owner_code") == _PUBLISHER_CODE
    ).selectExpr(ID, "count AS n_own")
    partner_counts = id_counts.filter(F.col("owner_code") != _PUBLISHER_CODE).toDF(
        "partner_code", "partner_ncid", "n_partner"
    )
    known_links = skew_safe_lookup(
        skew_safe_lookup(links, publisher_counts, [ID]),
        partner_counts,
        ["partner_code", "partner_ncid"],
    )

    publisher_side = f"struct(n_own AS n, '{_PUBLISHER_CODE}' AS owner, {ID} AS id)"
    partner_side = "struct(n_partner AS n, partner_code AS owner, partner_ncid AS id)"
    sides = f"({publisher_side}, {partner_side})"
    field_exprs = [
        f"{side}.{field} AS {side}_{field}"
        for side in ("light", "heavy")
        for field in ("owner", "id")
    ]
    oriented_links = materialize(
        known_links.selectExpr(
            *_LINK_KEY_COLUMNS, f"least{sides} AS light", f"greatest{sides} AS heavy"
        ).selectExpr(*_LINK_KEY_COLUMNS, *field_exprs)
    )
    expanded_links = join_pairs(
        oriented_links,
        fingerprints.toDF("light_owner", "light_id", "fingerprint"),
        ["light_owner", "light_id"],
    )
    lookup_keys = ["heavy_owner", "heavy_id", "fingerprint"]
    lookup_results = skew_safe_lookup(
        expanded_links,
        fingerprints.toDF(*lookup_keys).withColumn("found", F.lit(True)),
        lookup_keys,
        "left",
    )
    return lookup_results.groupBy(_LINK_KEY_COLUMNS).agg(
        (F.count("found") > 0).alias("agrees")
    )


def estimate_false_links(link_results: DataFrame, published: DataFrame) -> DataFrame:
    """Estimate each project's number of false links to real records from its number of links to decoys.

    Every link to a decoy is false. The estimate assumes that false links are uniformly distributed over the published
    rows, so it scales the decoy links by the ratio of real rows to decoys. It is not a bound: it underestimates if the
    linker avoids decoys and overestimates if it favors them. ``false_share_error`` is the standard error from sampling
    alone. Rows are not deduplicated, because decoys share one ID and links to them are indistinguishable from duplicates.
    """
    n_real, n_decoys = published.agg(
        F.count_if(has_real_id()), F.count_if(is_decoy())
    ).first()
    real_per_decoy = F.lit(n_real / n_decoys if n_decoys else None).cast("double")
    return (
        link_results.filter(is_present(ID) & has_real_id("partner_ncid"))
        .groupBy(project_label(F.col("project_name")).alias("project"))
        .agg(
            F.count_if(~is_decoy()).alias("n_links"),
            F.count_if(is_decoy()).alias("n_decoy_links"),
        )
        .withColumn("n_false_estimate", F.col("n_decoy_links") * real_per_decoy)
        .withColumn(
            "false_share",
            F.expr(
                "IF(n_false_estimate > n_links, 1D, try_divide(n_false_estimate, n_links))"
            ),
        )
        .withColumn(
            "false_share_error",
            F.try_divide(F.sqrt("n_decoy_links") * real_per_decoy, "n_links"),
        )
    )


def project_overlap(
    link_results: DataFrame,
    published: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return the shared ID count and Jaccard index for each pair of projects with a released ID in common.

    IDs are first aggregated by the set of projects they were released to, whose size is bounded by the number of
    projects. Project pairs are then generated once per distinct set rather than once per ID.
    """
    projects_by_id = (
        link_results.filter(F.col("project_name").isNotNull())
        .groupBy(ID)
        .agg(F.sort_array(F.collect_set(F.lower("project_name"))).alias("projects"))
    )
    released = projects_by_id.join(
        published.filter(is_usable(attributes)).select(ID).distinct(), ID, "left_semi"
    )
    memberships = materialize(released.groupBy("projects").count()).select(
        "*", F.posexplode("projects").alias("place", "project_1")
    )
    project_sizes = memberships.groupBy("project_1").agg(
        F.sum("count").alias("n_ids_1")
    )
    shared_counts = (
        memberships.selectExpr(
            "*", "explode(slice(projects, place + 2, size(projects))) AS project_2"
        )
        .groupBy("project_1", "project_2")
        .agg(F.sum("count").alias("n_shared"))
    )
    return (
        shared_counts.join(project_sizes, "project_1")
        .join(project_sizes.toDF("project_2", "n_ids_2"), "project_2")
        .select("project_1", "project_2", "n_ids_1", "n_ids_2", "n_shared")
        .withColumn("jaccard", F.expr("n_shared / (n_ids_1 + n_ids_2 - n_shared)"))
    )

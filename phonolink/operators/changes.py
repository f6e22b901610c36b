"""Change data capture (CDC) for the inserts, updates and deletes that owners make after their export.

Changes may arrive late, duplicated or out of order. A record's *latest* change has the greatest
``changed_at``, with ties broken by the greatest ``change_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonolink.functions.cells import has_real_id, is_present
from phonolink.functions.phonetic import phonetic_signature
from phonolink.model import ATTRIBUTES, ID
from phonolink.operators.encoding import sign_usable, expand_signature_to_digests
from phonolink.operators.linking import pair_on, join_incremental
from phonolink.operators.ordering import with_range_slices
from phonolink.operators.records import latest_per_key
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import materialize

RECORD_KEY = ("owner_code", ID)
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """True for a delete. Every other kind of change carries the full new record."""
    return F.col("change_kind") == "delete"


def has_encodable_record(attributes: Sequence[str] = ATTRIBUTES) -> Column:
    """True for an insert or update with a valid ID and all attributes present."""
    return has_real_id() & ~is_delete() & is_present(*attributes)


def encode_changes(
    changes: DataFrame, attributes: Sequence[str] = ATTRIBUTES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the changes with a valid ID and their ``signature``, which is null for deletes and incomplete records."""
    signature = F.when(has_encodable_record(attributes), phonetic_signature(attributes))
    return changes.filter(has_real_id()).select(
        *RECORD_KEY, signature.alias("signature"), *CHANGE_ORDER, *keep
    )


def get_latest_changes(
    changes: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the latest change for each record, with its phonetic signature."""
    return latest_per_key(encode_changes(changes, attributes), RECORD_KEY, CHANGE_ORDER)


def get_deleted_records(changes: DataFrame) -> DataFrame:
    """Return the owner and ID of the records whose latest change is a delete."""
    latest = (
        changes.filter(has_real_id())
        .groupBy(*RECORD_KEY)
        .agg(F.max_by(is_delete(), F.struct(*CHANGE_ORDER)).alias("deleted"))
    )
    return latest.filter("deleted").select(*RECORD_KEY)


def split_by_arrival_time(changes: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the changes into ``n_batches`` batches that cover equal intervals of ``received_at``."""
    received_micros = F.unix_micros("received_at")
    min_micros, max_micros = changes.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return []
    interval_micros = (max_micros - min_micros) // n_batches + 1
    boundaries = [
        F.timestamp_micros(F.lit(min_micros + i * interval_micros))
        for i in range(n_batches + 1)
    ]
    return [
        changes.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def build_record_versions(
    records: DataFrame, changes: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return each distinct owner, ID and signature, flagged as valid ``before`` the changes, ``after`` them or both.

    A changed ID has no row with both flags set: its old versions expire, and a new version may be added.
    """
    latest = materialize(
        get_latest_changes(changes, attributes).select(*RECORD_KEY, "signature")
    )
    changed_keys = latest.select(*RECORD_KEY, F.lit(True).alias("changed"))
    exported = (
        sign_usable(records, attributes).select(*RECORD_KEY, "signature").distinct()
    )
    old_versions = skew_safe_lookup(
        exported, changed_keys, RECORD_KEY, "left"
    ).selectExpr(*RECORD_KEY, "signature", "true AS before", "changed IS NULL AS after")
    return old_versions.union(
        latest.filter(F.col("signature").isNotNull()).selectExpr("*", "false", "true")
    )


def get_links_before_changes(versions: DataFrame) -> DataFrame:
    """Return the distinct ``left_id, right_id`` links between owners ``a`` and ``b`` before the changes.

    ``versions`` is the output of ``build_record_versions``.
    """
    sides = [
        versions.filter(F.col("before") & (F.col("owner_code") == owner))
        for owner in "ab"
    ]
    return (
        pair_on(*sides, ["signature"])
        .selectExpr(f"a_{ID} AS left_id", f"b_{ID} AS right_id")
        .distinct()
    )


def compute_link_delta(versions: DataFrame) -> DataFrame:
    """Return the ID links between owners ``a`` and ``b`` that the changes ``added`` or ``removed``.

    ``versions`` is the output of ``build_record_versions``. Only links that involve a changed ID can differ,
    so no other pairs are generated.
    """
    sides = [versions.filter(F.col("owner_code") == owner) for owner in "ab"]
    return (
        join_incremental(*sides, ["signature"], is_new=F.expr("before <> after"))
        .groupBy(F.col(f"a_{ID}").alias("left_id"), F.col(f"b_{ID}").alias("right_id"))
        .agg(
            F.expr("bool_or(a_before AND b_before) AS before"),
            F.expr("bool_or(a_after AND b_after) AS after"),
        )
        .filter("before <> after")
        .selectExpr(
            "left_id", "right_id", "IF(after, 'added', 'removed') AS link_change"
        )
    )


def encoded_history(
    changes: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Build an SCD Type 2 history with the validity periods of each changed record's encodings.

    A change that keeps the same signature, such as a spelling variant or a redelivery, does not start a new period.

    The data may be skewed towards one record, so periods are computed within evenly sized range slices of the
    sorted changes and then merged wherever a record crosses a slice boundary.
    """
    slice_window = Window.partitionBy("_slice", *RECORD_KEY).orderBy(*CHANGE_ORDER)
    states = encode_changes(changes, attributes).fillna({"signature": ""})
    periods = materialize(
        with_range_slices(states, [*RECORD_KEY, *CHANGE_ORDER])
        .withColumn("previous", F.lag("signature").over(slice_window))
        .filter("previous IS DISTINCT FROM signature")
        .withColumn("valid_to", F.lead("changed_at").over(slice_window))
    )
    merged_periods = (
        periods.join(
            F.broadcast(_get_slice_boundary_states(periods)),
            ["_slice", *RECORD_KEY],
            "left",
        )
        .filter(
            "signature <> '' AND coalesce(previous, state_before) IS DISTINCT FROM signature"
        )
        .withColumn("valid_to", F.coalesce("valid_to", "next_start"))
        .selectExpr(
            "change_id",
            *RECORD_KEY,
            "signature",
            "changed_at AS valid_from",
            "valid_to",
        )
    )
    return expand_signature_to_digests(merged_periods, attributes)


def _get_slice_boundary_states(periods: DataFrame) -> DataFrame:
    """For records that span slices, return the state before each slice and the start of the next period after it.

    Only the first and last record of a slice can cross a boundary, so there are at most two rows per slice.
    """
    record_key = F.struct(*RECORD_KEY)
    boundary_keys = periods.groupBy("_slice").agg(
        F.array(F.min(record_key), F.max(record_key)).alias("ends")
    )
    boundary_periods = periods.join(F.broadcast(boundary_keys), "_slice").filter(
        F.array_contains("ends", record_key)
    )
    slice_states = boundary_periods.groupBy("_slice", *RECORD_KEY).agg(
        F.expr(
            "max(struct(signature, changed_at, valid_to)) FILTER (WHERE previous IS NULL) AS opening"
        ),
        F.expr("max(signature) FILTER (WHERE valid_to IS NULL) AS closing_state"),
    )
    record_window = Window.partitionBy(*RECORD_KEY).orderBy("_slice")
    first_start = F.expr(
        "IF(opening.signature = state_before, opening.valid_to, opening.changed_at)"
    )
    return (
        slice_states.withColumn(
            "state_before", F.lag("closing_state").over(record_window)
        )
        .withColumn(
            "next_start",
            F.min(first_start).over(
                record_window.rowsBetween(1, Window.unboundedFollowing)
            ),
        )
        .filter("state_before IS NOT NULL OR next_start IS NOT NULL")
        .select("_slice", *RECORD_KEY, "state_before", "next_start")
    )

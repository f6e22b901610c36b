"""Test helpers for generating synthetic person records and measuring shuffle volume."""

import uuid
from types import SimpleNamespace

from phonolink.model import ATTRIBUTES


def generate_persons_df(
    spark, n_rows, cardinalities=(5000, 5000, 5000, 5000, 3, 3), seed=0
):
    """Generate ``n_rows`` person records with single-character attributes of the given ``cardinalities``."""
    code_point_exprs = [
        f"65536 + pmod(xxhash64({seed}, {i}, id), {cardinality})"
        for i, cardinality in enumerate(cardinalities)
    ]
    attribute_exprs = [
        f"decode(unhex(lpad(hex({code_point}), 8, '0')), 'UTF-32')"
        for code_point in code_point_exprs
    ]
    return (
        spark.range(n_rows, numPartitions=4)
        .selectExpr("id", "string(id)", *attribute_exprs)
        .toDF("row_no", "ncid", *ATTRIBUTES)
    )


def measure_shuffle(spark, build_df):
    """Collect ``build_df()`` and return its ``rows`` with the shuffle records (``shuffled``) and bytes (``n_bytes``) written."""
    sc = spark.sparkContext
    sc.setJobGroup(job_group := uuid.uuid4().hex, "")
    rows = build_df().collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    records_written = [attempt.shuffleWriteRecords() for attempt in attempts]
    assert any(records_written)
    return SimpleNamespace(
        rows=rows,
        shuffled=sum(records_written),
        n_bytes=sum(attempt.shuffleWriteBytes() for attempt in attempts),
    )

"""Check that query plans scale to large and skewed tables."""

import pytest
from pyspark.sql import functions as F

import phonolink
from phonolink.model import ATTRIBUTES
from phonolink.operators import clustering, link_sizes, ordering, skew, tolerant
from phonolink.operators.linking import join_small_to_large, pair_on
from phonolink.queries import encoding, linking, uploads
from phonolink.queries.inputs import read_left_and_right
from tests.plain import collect_multiset, get_query_plan
from tests.statements import QUERIES

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_skewed_df(spark, n):
    """Return ``n`` rows, a third of which share the hot key -1."""
    return spark.range(n, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "id"
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("narrow", [False, True])
@pytest.mark.parametrize("n_left, n_right", [(3000, 3000), (60_000, 30), (30, 60_000)])
def test_skewed_join_matches_plain_join_and_spreads_hot_key(
    spark, configure, n_left, n_right, narrow
):
    configure(NO_COALESCE_CONF)
    left = create_skewed_df(spark, n_left)
    right = create_skewed_df(spark, n_right).withColumnRenamed("id", "other")
    pairs = skew.join_pairs(left, right, ["key"], narrow=narrow)
    checksum_aggs = [F.count("*"), F.bit_xor(F.xxhash64("key", "id", "other"))]
    assert (
        pairs.agg(*checksum_aggs).first()
        == left.join(right, "key").agg(*checksum_aggs).first()
    )
    assert max_partition_fraction(pairs) < 0.4


def test_number_of_salted_hot_keys_is_not_capped(spark, configure):
    configure({"spark.sql.shuffle.partitions": "100"})
    df = spark.range(250_000).selectExpr("id % 25000 AS key")
    assert (
        skew.estimate_join(df, df, ["key"]).grids.where("_rows * _columns > 1").count()
        == 25_000
    )


def count_shuffled_rows(spark, df):
    """Return the total shuffle write records across all stages that compute ``df``."""
    sc = spark.sparkContext
    sc.setJobGroup(job_group := f"measured-{id(df)}", "")
    df.write.format("noop").mode("overwrite").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_joining_small_batch_does_not_shuffle_large_skewed_table(spark):
    small_df = spark.range(1, 4).toDF("key")
    large_df = spark.range(2_000_000).selectExpr("IF(id % 50 = 0, -1, id) AS key", "id")
    assert count_shuffled_rows(spark, pair_on(small_df, large_df, ["key"])) <= 40_003
    assert (
        count_shuffled_rows(spark, join_small_to_large(small_df, large_df, ["key"]))
        <= 6
    )


def test_tolerant_linking_handles_two_million_distinct_digests(spark):
    published = spark.range(1_000_000).selectExpr(
        "id", "sha2(string(id), 256) AS x", "sha2(string(-id - 1), 256) AS y"
    )
    partner = published.where("id % 1000 = 0").withColumn(
        "y", F.expr("IF(id % 2000 = 0, y, 'other')")
    )
    links = phonolink.link_tolerantly(published, partner, "id")
    assert collect_multiset(
        links.groupBy(F.expr("left_id = right_id"), "odd_attribute").count()
    ) == {(True, None, 500): 1, (True, "y", 500): 1}


def test_key_counts_use_no_python_udfs(spark, small_dir):
    plan = get_query_plan(
        link_sizes.link_size_forecast(*read_left_and_right(spark, small_dir))
    )
    assert "Expand" in plan and not any(
        node in plan for node in ("Pandas", "Python", "Arrow")
    )


def test_tolerant_links_on_hot_key_have_no_duplicates(spark):
    def create_persons_df(age_expr):
        attribute_expr = (
            "IF(key = -1, 'X', decode(unhex(lpad(hex(65536 + id), 8, '0')), 'UTF-32'))"
        )
        return (
            create_skewed_df(spark, 3000)
            .selectExpr("id", "'id'", *[attribute_expr] * 5, age_expr)
            .toDF("row_no", "ncid", *ATTRIBUTES)
        )

    links = tolerant.link_all_but_one(
        create_persons_df("'40'"), create_persons_df("IF(id % 2 = 0, '40', '50')")
    )
    assert "_salt" in get_query_plan(links)
    counts = links.groupBy("n_agree").agg(
        F.count("*"), F.count_distinct("a_row_no", "b_row_no")
    )
    assert collect_multiset(counts) == {
        (5, 501_000, 501_000): 1,
        (6, 501_000, 501_000): 1,
    }


def test_uniform_keys_are_joined_without_salting(spark):
    assert "_salt" not in get_query_plan(
        skew.join_pairs(spark.range(50_000), spark.range(50_000), ["id"])
    )


def test_hash_join_bounds_partition_size_or_falls_back_to_sort_merge(
    spark, monkeypatch
):
    join_inputs = spark.range(90_000), spark.range(60_000)
    monkeypatch.setattr(skew, "MAX_HASHED_ROWS", 2000)
    joined = skew.join_pairs(*join_inputs, ["id"], narrow=True)
    assert (
        "ShuffledHashJoin" in get_query_plan(joined)
        and max_partition_fraction(joined) * 60_000 < 2200
    )
    monkeypatch.setattr(skew, "MAX_HASH_JOIN_TASKS", 16)
    assert "SortMergeJoin" in get_query_plan(
        skew.join_pairs(*join_inputs, ["id"], narrow=True)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_lookup_against_own_aggregate(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
        }
    )
    df = create_skewed_df(spark, 60_000)
    joined = skew.skew_safe_lookup(
        df, df.groupBy("key").count().where("key <> 1"), ["key"], how
    )
    regrouped = joined.groupBy("key").agg(*map(F.sum, joined.columns[1:]))
    regrouped.collect()
    assert "skew=true" in get_query_plan(regrouped)


def test_sort_spreads_identical_rows_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    numbered = ordering.with_row_number(
        ordering.sort_evenly(create_skewed_df(spark, 30_000).drop("id"), ["key"]),
        "position",
    )
    keys, positions = numbered.toArrow().columns
    assert keys.to_pylist() == sorted(
        keys.to_pylist()
    ) and positions.to_pylist() == list(range(1, 30_001))
    assert max_partition_fraction(numbered) < 0.25


def test_rank_spreads_skewed_group_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    ranked = ordering.with_rank(
        create_skewed_df(spark, 30_000),
        ["key"],
        [F.desc("id")],
        "rank",
        max_group_rows=1000,
    )
    assert (
        ranked.where("rank = IF(key = -1, (30000 - id) / 3, 1)").count()
        == ranked.count()
        == 30_000
    )
    assert max_partition_fraction(ranked.where("key = -1")) < 0.6


def test_reports_on_billions_of_links_do_not_materialize_pairs(spark):
    def create_persons_df(n):
        first_attribute_expr = "IF(id % 3 = 0, 'X', char(65 + id % 23))"
        return (
            spark.range(n)
            .selectExpr("id", "'id'", first_attribute_expr, *["'X'"] * 5)
            .toDF("row_no", "ncid", *ATTRIBUTES)
        )

    left = create_persons_df(150_000)
    right = create_persons_df(90_000)
    assert (
        link_sizes.link_size_forecast(left, right).agg(F.max("n_pairs")).first()[0]
        == 150_000 * 90_000
    )
    assert tolerant.link_mutual_best(left, right).isEmpty()
    assert tolerant.unlinked_records(left, right).isEmpty()
    assert collect_multiset(
        clustering.person_clusters(left, right).groupBy("cluster_size").count()
    ) == {(240_000, 240_000): 1}


def test_grouped_links_grow_linearly_for_many_to_many_keys(spark):
    left, right = (
        create_skewed_df(spark, n).selectExpr("id", "string(key) AS name")
        for n in (150_000, 90_000)
    )
    assert (
        phonolink.link_in_groups(left, right, "id").count()
        == (50_000 + 30_000 - 1) + 60_000
    )


def test_linkage_pipeline_has_no_python_udfs_or_nested_loop_joins(spark, small_dir):
    left, right = (
        phonolink.encode_dataset(records, "ncid", 10, ATTRIBUTES)
        for records in read_left_and_right(spark, small_dir)
    )
    plan = get_query_plan(
        phonolink.recover_matches(
            left, phonolink.link(left, right, "ncid"), "ncid", "left_id"
        )
    )
    assert not any(
        operator in plan
        for operator in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    for query in (encoding.encode_chosen_attributes, linking.link_chosen_attributes):
        plan = get_query_plan(query(spark, small_dir), "formatted")
        assert "Not(EqualTo(ncid,Fake Index))" in plan and "birth_age" not in plan
    assert "Exchange" not in get_query_plan(
        encoding.encode_chosen_attributes(spark, small_dir)
    )


def test_headers_are_selected_before_shuffle(spark, small_dir):
    assert "Partial" in get_query_plan(uploads.probe_first_records(spark, small_dir))


@pytest.mark.parametrize(
    "name",
    ["encode_typed_table", "link_five_of_six", "person_clusters", "assign_one_to_one"],
)
def test_result_is_recomputed_after_losing_shuffle_output_and_cached_blocks(
    spark, small_dir, name
):
    result = QUERIES[name](spark, small_dir)
    expected = collect_multiset(result)
    jsc = spark.sparkContext._jsc
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_multiset(result) == expected

"""Sketch-based approximate queries and spelling similarity search."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.model import ATTRIBUTES, ID, ROW_NO
from phonolink.operators import similarity, sketches
from phonolink.operators.encoding import encode_records, sign_usable
from phonolink.operators.records import union_owners, select_usable_records
from phonolink.queries import sql_parts as sql
from phonolink.queries.inputs import read_left_and_right, read_owner_tables
from phonolink.runtime import scratch_folder
from phonolink.sources.tables import read_table, write_table, write_tables

# Midpoint between the frequency that must be reported (1%) and the frequency that must not be (0.5%).
DOMINANT_SHARE = 0.0075

LOOK_ALIKE_SIMILARITY = 0.7


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys in owner a's table for each attribute combination."""
    return sketches.estimate_distinct_keys(read_table(spark, data_dir, "persons_a"))


def approx_owner_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many people each pair of owners has in common, using a key sketch written by each owner."""
    encoded_by_owner = {
        owner: encode_records(df, ID, ATTRIBUTES)
        for owner, df in read_owner_tables(spark, data_dir).items()
    }
    encoded_by_owner["c"] = select_usable_records(
        read_table(spark, data_dir, "encoded_c"), ID, ATTRIBUTES
    )
    sketches_by_owner = {
        owner: sketches.build_key_sketch(df) for owner, df in encoded_by_owner.items()
    }
    sketches_df = union_owners(
        write_tables(scratch_folder(spark, "summaries"), **sketches_by_owner)
    )
    return sketches.estimate_overlaps(sketches_df, [("a", "b"), ("a", "c"), ("b", "c")])


def approx_frequent_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent digests in owner c's file, which cause join skew and are the easiest to guess."""
    return sketches.estimate_frequent_values(
        read_table(spark, data_dir, "encoded_c"), DOMINANT_SHARE
    )


def approx_candidate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 candidate counts for owner a's records when linking on a single attribute."""
    return sketches.compute_candidate_quantiles(
        *read_left_and_right(spark, data_dir), percentiles=[50, 90, 99]
    )


APPROX_CANDIDATE_QUANTILES_SQL = f"""
    WITH {sql.PERSONS_CTE},
    partners AS (SELECT *, count(*) AS n FROM {sql.cells("b")} GROUP BY ALL),
    loads AS (
        SELECT attribute, list_sort(list(coalesce(n, 0))) AS sorted, count(*) AS n_records
        FROM {sql.cells("a")} LEFT JOIN partners USING (attribute, value) GROUP BY attribute)
    SELECT attribute, percentile_no, sorted[(n_records * percentile_no + 99) // 100] AS n_candidates, n_records
    FROM (SELECT *, unnest([50, 90, 99]) AS percentile_no FROM loads)"""


def prefilter_link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter owner a's records to link candidates, using only a Bloom filter of owner b's keys."""
    left_df, right_df = map(sign_usable, read_left_and_right(spark, data_dir))
    bloom_filter_df = write_table(
        sketches.build_bloom_filter(right_df), scratch_folder(spark, "key-filter")
    )
    return sketches.apply_bloom_filter(left_df, bloom_filter_df).select(ROW_NO, ID)


def approx_similar_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owner a's near-duplicate records by spelling similarity, including duplicates that phonetic codes miss."""
    return similarity.find_similar_records(
        read_table(spark, data_dir, "persons_a"), LOOK_ALIKE_SIMILARITY
    )

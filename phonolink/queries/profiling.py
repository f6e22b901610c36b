"""Queries that profile the owners' tables and forecast linkage results."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.model import ATTRIBUTES
from phonolink.operators import link_sizes, profiling
from phonolink.operators.key_counts import all_masks, mask_to_attributes
from phonolink.queries import sql_parts as sql
from phonolink.queries.inputs import read_left_and_right, read_owner_tables
from phonolink.queries.sql_parts import ATTRIBUTE_LIST, expand_template
from phonolink.sources.tables import read_table


def profile_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and selectivity of each attribute to help choose join keys."""
    return profiling.profile_attributes(read_owner_tables(spark, data_dir))


PROFILE_ATTRIBUTES_SQL = f"""
    WITH {sql.PERSONS_CTE},
    every_column AS (SELECT *, unnest([{expand_template("'@'")}]) AS attribute FROM (VALUES ('a'), ('b')) AS t(owner_code)),
    clear AS (
        SELECT owner_code, attribute, count(*) AS n_cells, count(nullif(value, '')) AS n_filled,
            count(DISTINCT nullif(value, '')) AS n_different
        FROM {sql.cells("persons", "owner_code")} GROUP BY ALL),
    shares AS (
        SELECT owner_code, attribute, value, count(*) / sum(count(*)) OVER (PARTITION BY owner_code, attribute) AS share
        FROM {sql.cells("coded", "owner_code")} WHERE value IS NOT NULL GROUP BY owner_code, attribute, value)
    SELECT owner_code, attribute, coalesce(max(n_cells - n_filled), 0) AS n_missing,
        coalesce(max(n_filled), 0) AS n_present, coalesce(max(n_different), 0) AS n_values, count(value) AS n_codes,
        first(value ORDER BY share DESC, value) AS top_code, max(share) AS top_share,
        -sum(share * log2(share)) AS entropy_bits
    FROM every_column LEFT JOIN clear USING (owner_code, attribute) LEFT JOIN shares USING (owner_code, attribute)
    GROUP BY ALL"""


def audit_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs within each owner's table, since recovery by ID would release every record sharing one."""
    return profiling.audit_record_ids(read_owner_tables(spark, data_dir))


AUDIT_RECORD_IDS_SQL = f"""
    WITH {sql.PERSONS_CTE}
    SELECT *, CASE WHEN n_spellings = 1 THEN 'copies' WHEN n_keys = 1 THEN 'variants' ELSE 'conflict' END AS finding
    FROM (
        SELECT owner_code, p.ncid, count(*) AS n_rows, count(DISTINCT [{expand_template("nullif(p.@, '')")}]) AS n_spellings,
            count(DISTINCT [{expand_template("coded.@")}]) AS n_keys
        FROM persons p JOIN coded USING (owner_code, row_no) WHERE p.ncid <> '' GROUP BY ALL HAVING n_rows > 1)"""


def code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Soundex codes shared by multiple distinct spellings in owner a's table."""
    return profiling.code_collisions(read_table(spark, data_dir, "persons_a"))


CODE_COLLISIONS_SQL = f"""
    WITH spellings AS (
        SELECT attribute, {sql.code("value")} AS code, {sql.upper("value")} AS spelling, count(*) AS n
        FROM {sql.cells("persons_a")} WHERE value <> '' GROUP BY ALL)
    SELECT attribute, code, sum(n)::BIGINT AS n_cells, count(*) AS n_spellings,
        first(spelling ORDER BY n DESC, spelling) AS top_spelling, max(n) AS n_top
    FROM spellings GROUP BY ALL HAVING n_spellings > 1"""


def find_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owner a's records with identical encodings so they can be deduplicated before publishing."""
    return profiling.find_duplicate_records(read_table(spark, data_dir, "persons_a"))


FIND_DUPLICATE_RECORDS_SQL = f"""
    WITH {sql.PERSONS_CTE}
    SELECT row_no, ncid, min(row_no) OVER alike AS keep_row_no, count(*) OVER alike AS group_size,
        count(DISTINCT ncid) OVER alike AS n_ids
    FROM a WINDOW alike AS (PARTITION BY {ATTRIBUTE_LIST}) QUALIFY group_size > 1"""


def _key_counts_sql(on: str) -> str:
    return f"""(
        SELECT {on}, count(*) FILTER (owner_code = 'a') AS n_a, count(*) FILTER (owner_code = 'b') AS n_b
        FROM coded WHERE usable GROUP BY ALL)"""


def link_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs that each of the 63 attribute combinations would produce, without running the linkage."""
    return link_sizes.link_size_forecast(*read_left_and_right(spark, data_dir))


LINK_SIZE_FORECAST_SQL = f"WITH {sql.PERSONS_CTE} " + expand_template(
    f"""SELECT '@' AS link_on, count(*) AS n_keys, coalesce(sum(n_a * n_b), 0)::BIGINT AS n_pairs,
        coalesce(sum(n_a), 0)::BIGINT AS n_a_linked, coalesce(sum(n_b), 0)::BIGINT AS n_b_linked
    FROM {_key_counts_sql("@")} WHERE n_a * n_b > 0""",
    " UNION ALL ",
    [
        ",".join(mask_to_attributes(mask, ATTRIBUTES))
        for mask in all_masks(len(ATTRIBUTES))
    ],
)


def heaviest_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 join keys that would produce the most pairs when linking on surname and city."""
    keys_df = link_sizes.heaviest_link_keys(
        *read_left_and_right(spark, data_dir),
        on=["last_name", "res_city_desc"],
        top=100,
    )
    return keys_df.withColumnsRenamed(
        {"last_name": "last_code", "res_city_desc": "city_code"}
    )


HEAVIEST_LINK_KEYS_SQL = f"""
    WITH {sql.PERSONS_CTE}
    SELECT (row_number() OVER (ORDER BY n_a * n_b DESC, last_name, res_city_desc))::INT AS key_rank,
        last_name AS last_code, res_city_desc AS city_code, n_a, n_b, n_a * n_b AS n_pairs,
        n_a * n_b / sum(n_a * n_b) OVER () AS pair_share
    FROM {_key_counts_sql("last_name, res_city_desc")} WHERE n_a * n_b > 0 QUALIFY key_rank <= 100"""


def link_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the exact linkage by join cardinality: one-to-one, one-to-many, many-to-many or unmatched."""
    return link_sizes.link_multiplicity(*read_left_and_right(spark, data_dir))


LINK_MULTIPLICITY_SQL = f"""
    WITH {sql.PERSONS_CTE}
    SELECT n_a, n_b, count(*) AS n_keys, count(*) * n_a * n_b AS n_pairs FROM {_key_counts_sql(ATTRIBUTE_LIST)} GROUP BY n_a, n_b"""


def link_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute owner a's link rate by city and age group, with subtotals, to detect linkage bias."""
    rates_df = link_sizes.link_rate_by_group(
        *read_left_and_right(spark, data_dir), by=["res_city_desc", "birth_age"]
    )
    return rates_df.withColumnsRenamed(
        {"res_city_desc": "city_code", "birth_age": "age_code"}
    )


LINK_RATE_BY_GROUP_SQL = f"""
    WITH {sql.PERSONS_CTE},
    marked AS (
        SELECT coalesce(res_city_desc, 'missing') AS city, coalesce(birth_age, 'missing') AS age, usable,
            row_no IN (SELECT row_no FROM a SEMI JOIN b USING ({ATTRIBUTE_LIST})) AS linked
        FROM coded WHERE owner_code = 'a')
    SELECT coalesce(city, 'all') AS city_code, coalesce(age, 'all') AS age_code, count(*) AS n_rows,
        count(*) FILTER (usable) AS n_usable, count(*) FILTER (linked) AS n_linked, n_linked / n_rows AS link_rate
    FROM marked GROUP BY CUBE (city, age) HAVING n_rows > 0"""


def phonetic_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links by the attributes whose spellings differ, showing how many depend on phonetic encoding."""
    return link_sizes.phonetic_gain(*read_left_and_right(spark, data_dir))


_DIFFERING = expand_template(f"IF({sql.upper('x.@')} = {sql.upper('y.@')}, NULL, '@')")

PHONETIC_GAIN_SQL = f"""
    WITH {sql.PERSONS_CTE},
    pairs AS (
        SELECT a.row_no, coalesce(nullif(concat_ws(',', {_DIFFERING}), ''), 'none') AS differing
        FROM a JOIN b USING ({ATTRIBUTE_LIST}) JOIN persons_a x ON x.row_no = a.row_no JOIN persons_b y ON y.row_no = b.row_no)
    SELECT differing, count(*) AS n_pairs, count(DISTINCT row_no) AS n_a_rows,
        count(*) / sum(count(*)) OVER () AS pair_share
    FROM pairs GROUP BY differing"""

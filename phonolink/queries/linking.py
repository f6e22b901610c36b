"""Queries that link records across owners."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.model import ATTRIBUTES, ID, ROW_NO
from phonolink.operators import assignment, linking, tolerant
from phonolink.operators.encoding import encode_dataset, encode_records
from phonolink.operators.records import union_owners
from phonolink.plans import exchange
from phonolink.queries import sql_parts as sql
from phonolink.queries.inputs import (
    NOISE,
    PROJECT,
    SEED,
    read_left_and_right,
    exported_owner,
)
from phonolink.queries.sql_parts import ATTRIBUTE_LIST, expand_template
from phonolink.runtime import run_concurrently, scratch_folder
from phonolink.sources.tables import read_table
from phonolink.sources.workspace import read_links, read_matches, write_encoded

NAMES_AND_STREET = ("last_name", "first_name", "street_name")
PASSES = (
    ATTRIBUTES,
    ("last_name", "first_name", "street_name", "res_city_desc"),
    ("last_name", "first_name", "midl_name", "birth_age"),
)


def encode_link_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end CSV exchange and return each owner's encoded records that match the other owner's."""
    left_owner, right_owner = run_concurrently(
        spark,
        lambda owner_code: exported_owner(spark, data_dir, owner_code, compress=True),
        "ab",
    )
    exchange.run_exchange(
        spark,
        left_owner,
        right_owner,
        scratch_folder(spark, "linker"),
        PROJECT,
        ID,
        NOISE,
        compress=True,
    )
    workspaces = {"a": left_owner.workspace, "b": right_owner.workspace}
    return union_owners(
        {
            owner_code: read_matches(spark, workspace, PROJECT)
            for owner_code, workspace in workspaces.items()
        }
    )


ENCODE_LINK_RECOVER_SQL = f"""
    WITH {sql.PERSONS_CTE},
    linked AS (
        SELECT owner_code, ncid FROM a SEMI JOIN b USING ({ATTRIBUTE_LIST})
        UNION SELECT owner_code, ncid FROM b SEMI JOIN a USING ({ATTRIBUTE_LIST}))
    SELECT owner_code, ncid, {expand_template("sha256(@) AS @")} FROM coded JOIN linked USING (owner_code, ncid) WHERE usable"""


def link_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link owners a and b using only their published directories and return the matched ID pairs."""

    def publish_owner(owner_code: str) -> str:
        workspace = scratch_folder(spark, f"owner-{owner_code}")
        records_df = read_table(spark, data_dir, f"persons_{owner_code}")
        write_encoded(
            encode_dataset(
                records_df, ID, NOISE, ATTRIBUTES, seed=f"{SEED}-{owner_code}"
            ),
            workspace,
            compress=True,
        )
        return workspace

    linker_workspace = scratch_folder(spark, "linker")
    exchange.link_project(
        spark,
        *run_concurrently(spark, publish_owner, "ab"),
        linker_workspace,
        PROJECT,
        ID,
    )
    return read_links(spark, linker_workspace, PROJECT)


LINK_OWNERS_SQL = f"WITH {sql.PERSONS_CTE} SELECT a.ncid AS left_id, b.ncid AS right_id FROM a JOIN b USING ({ATTRIBUTE_LIST})"


def _read_encoded_b_and_c(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    encoded_b_df = encode_records(
        read_table(spark, data_dir, "persons_b"), ID, ATTRIBUTES
    )
    return encoded_b_df, read_table(spark, data_dir, "encoded_c").drop(ROW_NO)


def link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join owner b's encoded records to owner c's published rows on all attributes and return the ID pairs."""
    return linking.link(*_read_encoded_b_and_c(spark, data_dir), ID)


LINK_SQL = f"""
    WITH {sql.PERSONS_CTE}, {sql.PUBLISHED_CTE}
    SELECT b.ncid AS left_id, c.ncid AS right_id FROM b JOIN c ON {expand_template("sha256(b.@) = c.@", " AND ")}"""


def link_chosen_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record pairs that match on last name, first name and street."""
    return linking.link_records(*read_left_and_right(spark, data_dir), NAMES_AND_STREET)


LINK_CHOSEN_ATTRIBUTES_SQL = f"""
    WITH {sql.PERSONS_CTE}
    SELECT x.row_no AS a_row_no, y.row_no AS b_row_no, x.ncid AS left_id, y.ncid AS right_id
    FROM coded x JOIN coded y USING (last_name, first_name, street_name)
    WHERE x.owner_code = 'a' AND y.owner_code = 'b' AND {sql.is_valid_id("x.ncid")} AND {sql.is_valid_id("y.ncid")}"""


def link_received_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link owner a's plaintext records against owner c's published file."""
    links_df = linking.link_received(
        read_table(spark, data_dir, "persons_a"),
        read_table(spark, data_dir, "encoded_c"),
    )
    return links_df.withColumnRenamed("b_row_no", "c_row_no")


LINK_RECEIVED_FILE_SQL = f"""
    WITH {sql.PERSONS_CTE}, {sql.PUBLISHED_CTE}
    SELECT a.row_no AS a_row_no, c.row_no AS c_row_no, a.ncid AS left_id, c.ncid AS right_id
    FROM a JOIN c ON {expand_template("sha256(a.@) = c.@", " AND ")}"""


def link_three_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digests of people present in all three owners' datasets."""
    return linking.link_three_owners(
        *read_left_and_right(spark, data_dir), read_table(spark, data_dir, "encoded_c")
    )


LINK_THREE_OWNERS_SQL = f"""
    WITH {sql.PERSONS_CTE}, {sql.PUBLISHED_CTE}
    SELECT * FROM (SELECT {expand_template("sha256(@) AS @")}, count(*) AS n_a FROM a GROUP BY ALL)
    JOIN (SELECT {expand_template("sha256(@) AS @")}, count(*) AS n_b FROM b GROUP BY ALL) USING ({ATTRIBUTE_LIST})
    JOIN (SELECT {ATTRIBUTE_LIST}, count(*) AS n_c FROM c GROUP BY ALL) USING ({ATTRIBUTE_LIST})"""


def link_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records after stripping accents, padding and punctuation, flagging pairs that only match this way."""
    return linking.link_standardized(*read_left_and_right(spark, data_dir))


def link_swapped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records while allowing the last, first and middle name fields to be swapped."""
    return linking.link_swapped(*read_left_and_right(spark, data_dir))


LINK_SWAPPED_NAMES_SQL = f"""
    WITH {sql.PERSONS_CTE}
    SELECT a.row_no AS a_row_no, b.row_no AS b_row_no, {sql.n_agree("a", "b")} < 6 AS is_swapped
    FROM a JOIN b USING (street_name, res_city_desc, birth_age)
    WHERE list_sort([a.last_name, a.first_name, a.midl_name]) = list_sort([b.last_name, b.first_name, b.midl_name])"""


def link_in_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records one-to-one in three passes, from strict to loose, each over the remaining unmatched records."""
    return linking.link_in_passes(*read_left_and_right(spark, data_dir), PASSES)


_PASS_STEPS = ",".join(
    f"""
    pass_{pass_no} AS MATERIALIZED (
        SELECT min(row_no) FILTER (owner_code = 'a') AS a_row_no, min(row_no) FILTER (owner_code = 'b') AS b_row_no,
            {pass_no} AS pass_no
        FROM left_{pass_no - 1} GROUP BY {", ".join(join_keys)} HAVING count(*) = 2 AND count(DISTINCT owner_code) = 2),
    left_{pass_no} AS (
        SELECT * FROM left_{pass_no - 1}
        WHERE IF(owner_code = 'a', row_no NOT IN (SELECT a_row_no FROM pass_{pass_no}),
            row_no NOT IN (SELECT b_row_no FROM pass_{pass_no})))"""
    for pass_no, join_keys in enumerate(PASSES, start=1)
)

LINK_IN_PASSES_SQL = f"""
    WITH {sql.PERSONS_CTE}, left_0 AS (SELECT * FROM coded WHERE usable), {_PASS_STEPS}
    SELECT * FROM pass_1 UNION ALL SELECT * FROM pass_2 UNION ALL SELECT * FROM pass_3"""


def link_five_of_six(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that match on at least five attributes, tolerating one typo, address change or missing value."""
    return tolerant.link_all_but_one(*read_left_and_right(spark, data_dir))


LINK_FIVE_OF_SIX_SQL = f"""
    WITH {sql.PERSONS_CTE},
    known_a AS (SELECT * FROM coded WHERE owner_code = 'a' AND {sql.is_valid_id()}),
    known_b AS (SELECT * FROM coded WHERE owner_code = 'b' AND {sql.is_valid_id()})
    SELECT * FROM {sql.near_pairs("known_a", "known_b")}"""


def link_published_tolerantly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID pairs of owners b and c that match on at least five attributes, using only their digests."""
    return tolerant.link_tolerantly(*_read_encoded_b_and_c(spark, data_dir), ID)


LINK_PUBLISHED_TOLERANTLY_SQL = f"""
    WITH own AS (SELECT row_no, ncid, {sql.digests()} FROM persons_b WHERE {sql.is_usable()}),
    theirs AS (SELECT * FROM encoded_c WHERE {sql.is_valid_id()})
    SELECT own.ncid AS left_id, theirs.ncid AS right_id, n_agree, odd_attribute
    FROM {sql.near_pairs("own", "theirs")} JOIN own ON own.row_no = a_row_no JOIN theirs ON theirs.row_no = b_row_no"""


def link_mutual_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unambiguous links, where each record is the other's unique best candidate."""
    return tolerant.link_mutual_best(*read_left_and_right(spark, data_dir))


LINK_MUTUAL_BEST_SQL = f"""
    WITH {sql.PERSONS_CTE}
    SELECT a_row_no, b_row_no, n_agree,
        count(*) OVER (PARTITION BY a_row_no) + count(*) OVER (PARTITION BY b_row_no) - 2 AS n_rivals
    FROM {sql.near_pairs("a", "b")}
    QUALIFY count(*) OVER (PARTITION BY a_row_no ORDER BY n_agree DESC) = 1
        AND count(*) OVER (PARTITION BY b_row_no ORDER BY n_agree DESC) = 1"""


def assign_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicting links in descending order of agreement so each record has at most one match."""
    return assignment.assign_one_to_one(*read_left_and_right(spark, data_dir))


def unlinked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's unmatched records and the reason they were not linked."""
    return tolerant.unlinked_records(*read_left_and_right(spark, data_dir))


UNLINKED_RECORDS_SQL = f"""
    WITH {sql.PERSONS_CTE}, pairs AS {sql.near_pairs("a", "b")},
    best AS (
        SELECT 'a' AS owner_code, a_row_no AS row_no, max(n_agree) AS n_agree FROM pairs GROUP BY ALL
        UNION ALL SELECT 'b', b_row_no, max(n_agree) FROM pairs GROUP BY ALL)
    SELECT owner_code, row_no, ncid,
        CASE WHEN NOT usable THEN 'unusable' WHEN n_agree = 5 THEN 'near_miss' ELSE 'no_partner' END AS reason
    FROM coded LEFT JOIN best USING (owner_code, row_no) WHERE n_agree IS DISTINCT FROM 6"""

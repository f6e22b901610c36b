"""Privacy audits of published files, and publishing queries that reduce disclosure risk."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.model import ATTRIBUTES, ID
from phonolink.operators import privacy
from phonolink.operators.encoding import encode_records
from phonolink.operators.linking import link
from phonolink.operators.records import align_id
from phonolink.plans import publish
from phonolink.queries import sql_parts as sql
from phonolink.queries.inputs import SECRET
from phonolink.queries.sql_parts import ATTRIBUTE_LIST, expand_template
from phonolink.runtime import scratch_folder
from phonolink.sources.tables import read_table
from phonolink.sources.workspace import read_encoded

COARSE_COLUMNS = ("last_name", "res_city_desc")

_LEADING = [(n, ", ".join(ATTRIBUTES[:n])) for n in range(1, len(ATTRIBUTES) + 1)]

_CODE_BOOK = """
    code_book AS (
        SELECT initial || lpad(number::VARCHAR, 3, '0') AS code
        FROM (
            SELECT initial, unnest(range(1000)) AS number
            FROM unnest(string_split('ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', '')) AS t(initial))
        WHERE NOT regexp_matches(number::VARCHAR, '[789]'))"""


def mask_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish owner c's file with IDs replaced by opaque tokens and return the private token mapping."""
    output_dir = scratch_folder(spark, "masked")
    published_df = read_table(spark, data_dir, "encoded_c")
    return publish.mask_record_ids(
        published_df, f"{output_dir}/public", f"{output_dir}/private", SECRET
    )


MASK_RECORD_IDS_SQL = f"""
    SELECT row_no, ncid, ncid IS NOT DISTINCT FROM 'Fake Index' AS is_decoy,
        {sql.hmac("'row:' || row_no", SECRET)} AS token
    FROM encoded_c"""


def link_masked_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link owner b to owner c's masked file, in which the linker cannot identify decoys, then unmask the result."""
    output_dir = scratch_folder(spark, "masked")
    published_df = read_table(spark, data_dir, "encoded_c")
    token_map_df = publish.mask_record_ids(
        published_df, f"{output_dir}/public", f"{output_dir}/private", SECRET
    )
    encoded_b_df = encode_records(
        read_table(spark, data_dir, "persons_b"), ID, ATTRIBUTES
    )
    links_df = link(
        encoded_b_df,
        align_id(read_encoded(spark, f"{output_dir}/public"), "token", ID),
        ID,
    )
    return privacy.unmask_links(links_df, token_map_df, "right_id").toDF(
        "left_id", "c_row_no", "right_id"
    )


LINK_MASKED_FILE_SQL = f"""
    WITH {sql.PERSONS_CTE}, {sql.PUBLISHED_CTE}
    SELECT b.ncid AS left_id, c.row_no AS c_row_no, c.ncid AS right_id
    FROM b JOIN c ON {expand_template("sha256(b.@) = c.@", " AND ")}"""


def suppress_rare_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish owner a's surname and city digests, suppressing keys shared by fewer than five IDs (k-anonymity)."""
    records_df = read_table(spark, data_dir, "persons_a")
    return publish.publish_common_keys(
        records_df, COARSE_COLUMNS, 5, scratch_folder(spark, "extract")
    )


SUPPRESS_RARE_KEYS_SQL = f"""
    SELECT *, count(DISTINCT ncid) OVER (PARTITION BY last_name, res_city_desc) AS n_ids
    FROM (SELECT ncid, {sql.digests(COARSE_COLUMNS)} FROM persons_a WHERE {sql.is_usable(COARSE_COLUMNS)})
    QUALIFY n_ids >= 5"""


def anonymity_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of owner a's anonymity set sizes as more attributes are disclosed."""
    return privacy.anonymity_set_sizes(read_table(spark, data_dir, "persons_a"))


_SETS = " UNION ALL ".join(
    f"SELECT {n} AS n_attributes, count(*) AS set_size FROM a GROUP BY {key_columns}"
    for n, key_columns in _LEADING
)

ANONYMITY_SET_SIZES_SQL = f"""
    WITH {sql.PERSONS_CTE}
    SELECT *, sum(n_records) OVER (PARTITION BY n_attributes ORDER BY set_size) / (SELECT count(*) FROM a)
        AS share_at_most
    FROM (SELECT *, count(*) AS n_sets, sum(set_size)::BIGINT AS n_records FROM ({_SETS}) GROUP BY ALL)"""


def digest_reversal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digests in owner c's file with the Soundex codes that a dictionary attack would recover."""
    return privacy.digest_reversal_audit(read_table(spark, data_dir, "encoded_c"))


DIGEST_REVERSAL_AUDIT_SQL = f"""
    WITH {_CODE_BOOK}
    SELECT attribute, value AS digest, code, count(*) FILTER (ncid IS DISTINCT FROM 'Fake Index') AS n_records,
        count(*) FILTER (ncid = 'Fake Index') AS n_decoys
    FROM {sql.cells("encoded_c", "ncid")} LEFT JOIN code_book ON value = sha256(code) WHERE value <> '' GROUP BY ALL"""


def decoy_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count owner c's decoys that are identifiable because they contain codes Soundex never produces."""
    return privacy.decoy_exposure_audit(read_table(spark, data_dir, "encoded_c"))


DECOY_EXPOSURE_AUDIT_SQL = f"""
    WITH {_CODE_BOOK},
    impossible AS (
        SELECT sha256(code) FROM code_book WHERE regexp_full_match(code, '[A-Y](0[1-5][0-5]|[0-5]0[1-5])')),
    told AS (
        SELECT ncid IS NOT DISTINCT FROM 'Fake Index' AS is_decoy,
            {expand_template("(@ IN (FROM impossible) IS TRUE)::INT", " + ")} AS n_telling
        FROM encoded_c)
    SELECT *, n_decoys / nullif(sum(n_decoys) OVER (), 0) AS decoy_share FROM (
        SELECT n_telling::INT AS n_telling, count(*) FILTER (NOT is_decoy) AS n_records,
            count(*) FILTER (is_decoy) AS n_decoys
        FROM range(7) AS t(n_telling) LEFT JOIN told USING (n_telling) GROUP BY ALL)"""


def frequency_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of owner c's file owner b could infer with a frequency attack."""
    published_df, reference_df = (
        read_table(spark, data_dir, name) for name in ("encoded_c", "persons_b")
    )
    return privacy.frequency_exposure_audit(published_df, reference_df)


def _frequency_rank_sql(table: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY n DESC, value) AS frequency_rank
        FROM (SELECT *, count(*) AS n FROM {sql.cells(table)} WHERE value <> '' GROUP BY ALL))"""


FREQUENCY_EXPOSURE_AUDIT_SQL = f"""
    WITH {sql.PERSONS_CTE}, known AS (SELECT * FROM coded WHERE owner_code = 'b')
    SELECT attribute, frequency_rank, p.value AS digest, p.n AS n_published, k.value AS guessed_code, k.n AS n_known,
        p.value = sha256(k.value) AS is_right
    FROM {_frequency_rank_sql("encoded_c")} p JOIN {_frequency_rank_sql("known")} k USING (attribute, frequency_rank)"""


def decoy_link_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false links between owner a's records and owner c's decoys when joining on one to six attributes."""
    return privacy.decoy_link_cost(
        read_table(spark, data_dir, "persons_a"),
        read_table(spark, data_dir, "encoded_c"),
    )


DECOY_LINK_COST_SQL = f"""
    WITH {sql.PERSONS_CTE},
    own AS (SELECT row_no, {expand_template("sha256(@) AS @")} FROM a),
    complete AS (SELECT ncid, {ATTRIBUTE_LIST} FROM encoded_c WHERE ncid <> '' AND {expand_template("@ <> ''", " AND ")})
    """ + " UNION ALL ".join(
    f"""SELECT {n} AS n_attributes, coalesce(sum(n), 0)::BIGINT AS n_pairs,
        coalesce(sum(n_decoys), 0)::BIGINT AS n_decoy_pairs, count(*) AS n_linked,
        count(*) FILTER (n = n_decoys) AS n_only_decoys
    FROM own JOIN (
        SELECT {key_columns}, count(*) AS n, count(*) FILTER (ncid = 'Fake Index') AS n_decoys FROM complete GROUP BY ALL)
        USING ({key_columns})""" for n, key_columns in _LEADING
)

"""Queries that clean, encode and publish an owner's plaintext records."""

from pyspark.sql import DataFrame, SparkSession

from phonolink.model import ATTRIBUTES, ID, ROW_NO
from phonolink.operators import decoys, encoding, records, validation
from phonolink.operators.ordering import with_row_number
from phonolink.plans import publish
from phonolink.queries import sql_parts as sql
from phonolink.queries.inputs import (
    NOISE,
    SECRET,
    SEED,
    exported_owner,
    read_owner_tables,
    create_publisher_workspace,
)
from phonolink.queries.sql_parts import ATTRIBUTE_LIST, expand_template
from phonolink.runtime import scratch_folder
from phonolink.sources.tables import read_table, table_path, write_table
from phonolink.sources.workspace import read_encoded

CHOSEN = ("last_name", "first_name", "res_city_desc")
PART_ATTRIBUTES = ("p_name", "p_type", "p_size")
HIGHER_NOISE = 20


def _read_usable_a(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.select_usable_records(
        read_table(spark, data_dir, "persons_a"), ID, ATTRIBUTES
    )


_USABLE_A = f"usable_a AS (SELECT * FROM persons_a WHERE {sql.is_usable()})"


def encode_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode owner a's CSV with 10% decoys and write its published directory and exchange file."""
    owner = exported_owner(spark, data_dir, "a")
    publish.encode_file(
        spark,
        owner.source,
        owner.workspace,
        ID,
        NOISE,
        ATTRIBUTES,
        SEED,
        multiline=True,
        exchange_file=True,
    )
    return read_encoded(spark, owner.workspace)


ENCODE_DATASET_SQL = f"""
    WITH {_USABLE_A}
    SELECT ncid, {sql.digests()} FROM usable_a
    UNION ALL SELECT 'Fake Index', {sql.decoy_digests(SEED)} FROM {sql.decoy_numbers("usable_a", NOISE)}"""


def encode_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish owner b's CSV with accents, padding and punctuation stripped so spelling variants share a digest."""
    owner = exported_owner(spark, data_dir, "b")
    options = {"multiline": True, "exchange_file": True, "standardize": True}
    publish.encode_file(
        spark, owner.source, owner.workspace, ID, 0, ATTRIBUTES, SEED, **options
    )
    return read_encoded(spark, owner.workspace)


def encode_chosen_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode only owner b's name and city columns, keeping records with missing values in other attributes."""
    return encoding.encode_records(read_table(spark, data_dir, "persons_b"), ID, CHOSEN)


ENCODE_CHOSEN_ATTRIBUTES_SQL = (
    f"SELECT ncid, {sql.digests(CHOSEN)} FROM persons_b WHERE {sql.is_usable(CHOSEN)}"
)


def encode_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode a table with 10% decoys, casting its numeric ID and attribute to strings."""
    parts_df = spark.read.parquet(table_path(data_dir, "part"))
    return encoding.encode_dataset(parts_df, "p_partkey", NOISE, PART_ATTRIBUTES, SEED)


ENCODE_TYPED_TABLE_SQL = f"""
    WITH parts AS (
        SELECT p_partkey::VARCHAR AS p_partkey, p_name, p_type, p_size::VARCHAR AS p_size
        FROM part WHERE p_name <> '' AND p_type <> '' AND p_size IS NOT NULL)
    SELECT p_partkey, {sql.digests(PART_ATTRIBUTES)} FROM parts
    UNION ALL
    SELECT 'Fake Index', {sql.decoy_digests(SEED, PART_ATTRIBUTES)} FROM {sql.decoy_numbers("parts", NOISE)}"""


def encode_with_secret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode owner a's records with HMAC digests to prevent dictionary attacks by anyone without the secret."""
    encoded_df = encoding.encode_records(
        read_table(spark, data_dir, "persons_a"), ID, ATTRIBUTES, SECRET
    )
    return write_table(encoded_df, scratch_folder(spark, "keyed"))


ENCODE_WITH_SECRET_SQL = f"""
    SELECT ncid, {expand_template(sql.hmac(sql.code("@"), SECRET) + " AS @")} FROM persons_a WHERE {sql.is_usable()}"""


def encode_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the attributes of all of owner b's rows as digests, preserving nulls."""
    return encoding.encode_attributes(
        read_table(spark, data_dir, "persons_b").drop(ROW_NO), ID
    )


ENCODE_ATTRIBUTES_SQL = f"SELECT ncid, {expand_template('sha256(coalesce(' + sql.code('@') + ', @)) AS @')} FROM persons_b"


def phonetic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Soundex codes of owner b's attributes for inspection before hashing."""
    return encoding.phonetic_codes(read_table(spark, data_dir, "persons_b"), ATTRIBUTES)


PHONETIC_CODES_SQL = f"SELECT row_no, ncid, {expand_template('coalesce(' + sql.code('@') + ', @) AS @')} FROM persons_b"


def digest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash owner a's raw attribute values for partners that need exact matching."""
    return encoding.digest_columns(read_table(spark, data_dir, "persons_a"), ATTRIBUTES)


DIGEST_COLUMNS_SQL = (
    f"SELECT row_no, ncid, {expand_template('sha256(@) AS @')} FROM persons_a"
)


def flag_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each value in owner c's file, including the ID, matches the digest format."""
    return encoding.flag_digests(
        read_table(spark, data_dir, "encoded_c"), [ID, *ATTRIBUTES]
    )


FLAG_DIGESTS_SQL = f"SELECT row_no, {expand_template(sql.is_digest('@') + ' AS @', names=[ID, *ATTRIBUTES])} FROM encoded_c"


def select_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select owner a's ID, name and city columns."""
    return records.select_attributes(
        read_table(spark, data_dir, "persons_a"), ID, CHOSEN
    )


SELECT_ATTRIBUTES_SQL = (
    "SELECT ncid, last_name, first_name, res_city_desc FROM persons_a"
)


def as_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric and boolean columns to strings so the table can share a schema with decoys."""
    return records.as_strings(read_table(spark, data_dir, "pair_reviews"))


AS_STRINGS_SQL = "SELECT COLUMNS(*)::VARCHAR FROM pair_reviews"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owner a's rows that have no null or empty values."""
    return records.drop_incomplete(read_table(spark, data_dir, "persons_a"))


DROP_INCOMPLETE_SQL = "SELECT * FROM persons_a WHERE ncid <> '' AND " + expand_template(
    "@ <> ''", " AND "
)


def quarantine_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owner a's records that encoding rejects, with the reasons, so the owner can fix them."""
    persons_df = read_table(spark, data_dir, "persons_a")
    quarantine_df = publish.quarantine_incomplete(
        persons_df, scratch_folder(spark, "cleaned")
    )
    return quarantine_df.select(ROW_NO, ID, "missing_columns", "reserved_id")


QUARANTINE_INCOMPLETE_RECORDS_SQL = f"""
    SELECT row_no, ncid,
        concat_ws(',', {expand_template("IF(@ <> '', NULL, '@')", names=[ID, *ATTRIBUTES])}) AS missing_columns,
        ncid IS NOT DISTINCT FROM 'Fake Index' AS reserved_id
    FROM persons_a WHERE NOT {sql.is_usable()}"""


def noise_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each owner's usable records and the decoys added at each noise level."""
    noise_levels = [0, 10, 20, 29, 100]
    return records.union_owners(
        {
            owner_code: decoys.noise_budget(df.drop(ROW_NO), ID, noise_levels)
            for owner_code, df in read_owner_tables(spark, data_dir).items()
        }
    )


NOISE_BUDGET_SQL = f"""
    WITH sizes AS (
        SELECT 'a' AS owner_code, count(*) AS n_input, count(*) FILTER {sql.is_usable()} AS n_records FROM persons_a
        UNION ALL SELECT 'b', count(*), count(*) FILTER {sql.is_usable()} FROM persons_b)
    SELECT owner_code, noise, n_input, n_records, n_records * noise // 100 AS n_decoys,
        n_records + n_decoys AS n_published
    FROM (SELECT *, unnest([0, 10, 20, 29, 100]) AS noise FROM sizes)"""


def decoy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one random last-name code for each of owner b's rows."""
    return decoys.decoy_codes(
        spark, read_table(spark, data_dir, "persons_b").count(), ["last_name"], SEED
    )


DECOY_CODES_SQL = f"""
    SELECT decoy_no, {sql.decoy_code(SEED, "last_name")} AS last_name FROM {sql.decoy_numbers("persons_b", 100)}"""


def make_decoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate owner a's decoys at 20% noise, leaving their codes unhashed."""
    return decoys.make_decoys(_read_usable_a(spark, data_dir), ID, HIGHER_NOISE, SEED)


_DECOY_CODES = expand_template(
    lambda col_name: f"{sql.decoy_code(SEED, col_name)} AS {col_name}"
)

MAKE_DECOYS_SQL = f"""
    WITH {_USABLE_A}
    SELECT decoy_no, 'Fake Index' AS ncid, {_DECOY_CODES} FROM {sql.decoy_numbers("usable_a", HIGHER_NOISE)}"""


def add_decoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union owner a's phonetic codes with 10% decoys, producing the input to the hashing step."""
    usable_df = _read_usable_a(spark, data_dir)
    return decoys.add_decoys(
        encoding.phonetic_codes(usable_df, ATTRIBUTES),
        decoys.make_decoys(usable_df, ID, NOISE, SEED),
    )


ADD_DECOYS_SQL = f"""
    WITH {sql.PERSONS_CTE}
    SELECT ncid, {ATTRIBUTE_LIST} FROM a UNION ALL SELECT 'Fake Index', {_DECOY_CODES} FROM {sql.decoy_numbers("a", NOISE)}"""


def make_lifelike_decoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample decoys at 20% noise from owner a's code distribution so unusual codes do not reveal them."""
    codes_df = encoding.phonetic_codes(_read_usable_a(spark, data_dir), ATTRIBUTES)
    return encoding.digest_columns(
        decoys.make_lifelike_decoys(codes_df, ID, HIGHER_NOISE, SEED), ATTRIBUTES
    )


MAKE_LIFELIKE_DECOYS_SQL = f"""
    WITH {sql.PERSONS_CTE},
    lined_up AS (
        SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY value) - 1 AS place FROM {sql.cells("a")}),
    draws AS (
        SELECT *, ('0x' || sha256('{SEED}:' || decoy_no || ':' || attribute)[:15])::BIGINT
            % (SELECT count(*) FROM a) AS place
        FROM (SELECT *, unnest([{expand_template("'@'")}]) AS attribute FROM {sql.decoy_numbers("a", HIGHER_NOISE)}))
    SELECT decoy_no, 'Fake Index' AS ncid, {expand_template("max(sha256(value)) FILTER (attribute = '@') AS @")}
    FROM draws JOIN lined_up USING (attribute, place) GROUP BY decoy_no"""


def top_up_decoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add decoys to owner c's file to reach 20% noise, keeping all existing rows and requiring no plaintext."""
    published_df = read_table(spark, data_dir, "encoded_c").drop(ROW_NO)
    return publish.raise_noise(
        published_df, scratch_folder(spark, "owner-c"), ID, HIGHER_NOISE, SEED
    )


TOP_UP_DECOYS_SQL = f"""
    WITH sizes AS (SELECT count(*) FILTER (ncid = 'Fake Index') AS d, count(*) - d AS n FROM encoded_c)
    SELECT ncid, {ATTRIBUTE_LIST}, false AS is_new FROM encoded_c
    UNION ALL
    SELECT 'Fake Index', {sql.decoy_digests(SEED)}, true
    FROM (SELECT unnest(range(d, n * {HIGHER_NOISE} // 100)) AS decoy_no FROM sizes)"""


def obscure_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort owner c's rows by an attribute derived from the seed and add each row's position."""
    published_df = read_table(spark, data_dir, "encoded_c").drop(ROW_NO)
    return with_row_number(
        encoding.obscure_order(published_df, ID, SEED), "row_position"
    )


_SEEDED_ORDER = [encoding.choose_sort_attribute(ATTRIBUTES, SEED), *ATTRIBUTES, ID]

OBSCURE_ORDER_SQL = f"""
    SELECT ncid, {ATTRIBUTE_LIST}, row_number() OVER (ORDER BY {expand_template("@ NULLS FIRST", names=_SEEDED_ORDER)}) AS row_position
    FROM encoded_c"""


def publish_exchange_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge owner c's part files into one file sorted by city and return its records with their line positions."""
    lines_df = publish.publish_exchange_file(
        spark, create_publisher_workspace(spark, data_dir), "res_city_desc", ID
    )
    return lines_df.select("line_position", ID, *ATTRIBUTES)


PUBLISH_EXCHANGE_FILE_SQL = f"""
    SELECT row_number() OVER (ORDER BY {expand_template("@ NULLS FIRST", names=["res_city_desc", *ATTRIBUTES, ID])})
        AS line_position, *
    FROM (SELECT {expand_template("nullif(@, '') AS @", names=[ID, *ATTRIBUTES])} FROM encoded_c)"""


def validate_published_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each row of owner c's file for malformed digests and leaked plaintext."""
    published_df = read_table(spark, data_dir, "encoded_c")
    return publish.quarantine_damaged(
        published_df, scratch_folder(spark, "validated")
    ).drop(*ATTRIBUTES)


VALIDATE_PUBLISHED_FILE_SQL = f"""
    SELECT row_no, ncid, {expand_template(sql.is_digest("@") + " AS @_ok")},
        (ncid <> '' AND {expand_template("@_ok", " AND ")}) IS TRUE AS is_valid
    FROM encoded_c"""


def sample_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of owner c's file as a quick preview."""
    return records.sample_records(
        read_table(spark, data_dir, "encoded_c").orderBy(ROW_NO), 10
    )


SAMPLE_RECORDS_SQL = "SELECT * FROM encoded_c ORDER BY row_no LIMIT 10"


def detect_id_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count digests per column of owner c's file and flag the first column with non-digest values as the ID."""
    return validation.profile_digests(
        read_table(spark, data_dir, "encoded_c").drop(ROW_NO)
    )


_COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{col_name}' AS column_name, {col_no} AS column_no, count({col_name}) AS n_values,
        count(*) FILTER ({sql.is_digest(col_name)}) AS n_digests FROM encoded_c"""
    for col_no, col_name in enumerate([ID, *ATTRIBUTES], start=1)
)

DETECT_ID_COLUMN_SQL = f"""
    SELECT *, n_values = n_digests AS all_digests,
        column_no = min(column_no) FILTER (n_digests < n_values) OVER () IS TRUE AS is_id
    FROM ({_COLUMN_PROFILES})"""

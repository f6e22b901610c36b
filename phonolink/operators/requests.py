"""Batch processing of encode requests: the same few joins validate and then serve all of them.

Requests select different columns, so a record's codes are stored in a single array column, ``codes``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import sql_string_literal
from phonolink.functions.csv_text import as_field
from phonolink.functions.digests import digest, seeded_random_sql
from phonolink.functions.phonetic import soundex_sql
from phonolink.model import DECOY_ID
from phonolink.operators.decoys import decoy_code_sql, decoy_count
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import get_shuffle_partitions

# Matches an integer from 0 to 100 in ASCII digits; the capture group excludes leading zeros.
_NOISE = r"\A0*(100|[0-9]{1,2})\z"

DECOYS_PER_BLOCK = 100_000


def validate_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Parse each request's parameters and set ``refusal`` to the rejection reason, or null if it is valid.

    ``files`` has ``upload_id``, ``file_name`` and ``header`` for each current file. In the result,
    ``header`` lists the ID and then the attributes, and ``places`` holds their column indexes in the file.
    """
    joined_df = requests.select(
        "request_id", "noise", "matching_field", "source_file.*"
    ).join(files, "file_name", "left")
    parsed_df = joined_df.withColumns(
        {
            "percent": F.regexp_extract("noise", _NOISE, 1).try_cast("int"),
            "wanted": F.expr("array_union(array(matching_field), column_names)"),
        }
    )
    return parsed_df.selectExpr(
        "request_id",
        """CASE
            WHEN noise IS NULL OR matching_field IS NULL OR file_name IS NULL OR column_names IS NULL
                THEN 'missing_field'
            WHEN percent IS NULL THEN 'bad_noise'
            WHEN header IS NULL THEN 'no_file'
            WHEN size(array_except(wanted, array_remove(header, ''))) > 0 THEN 'unknown_column'
            WHEN size(wanted) = 1 THEN 'no_attributes'
        END AS refusal""",
        "upload_id",
        "percent AS noise",
        "wanted AS header",
        "transform(wanted, name -> int(array_position(header, name)) - 1) AS places",
    )


def build_request_codes(accepted: DataFrame, records: DataFrame) -> DataFrame:
    """Build ``request_id, id, codes`` for each request's usable records, from ``upload_id`` and ``fields``.

    Each file is read and parsed once, regardless of how many requests reference it.
    """
    request_records = skew_safe_lookup(
        records, accepted.select("upload_id", "request_id", "places"), ["upload_id"]
    )
    return (
        request_records.filter("forall(places, place -> get(fields, place) <> '')")
        .selectExpr(
            "request_id",
            "get(fields, places[0]) AS id",
            "fields",
            "slice(places, 2, size(places)) AS places",
        )
        .filter(f"id <> {sql_string_literal(DECOY_ID)}")
        .selectExpr(
            "request_id", "id", "transform(places, place -> fields[place]) AS cells"
        )
        .selectExpr(
            "request_id",
            "id",
            f"transform(cells, text -> {soundex_sql('text')}) AS codes",
        )
    )


def with_request_counts(accepted: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``n_records``, ``n_keys`` (distinct code combinations) and ``n_decoys`` to each request."""
    key_counts = codes.groupBy("request_id", F.concat_ws("", "codes")).count()
    request_counts = key_counts.groupBy("request_id").agg(
        F.expr("sum(count) AS n_records"), F.expr("count(*) AS n_keys")
    )
    requests_with_counts = accepted.join(request_counts, "request_id", "left").fillna(
        0, ["n_records", "n_keys"]
    )
    return requests_with_counts.withColumn(
        "n_decoys", decoy_count(F.col("n_records"), F.col("noise"))
    )


def generate_request_decoys(requests_with_counts: DataFrame, seed: str) -> DataFrame:
    """Generate ``request_id, id, codes`` for each request's decoys, in blocks distributed across tasks."""
    blocks = requests_with_counts.filter("n_decoys > 0").selectExpr(
        "request_id",
        "n_decoys",
        "places",
        f"explode(sequence(0, n_decoys - 1, {DECOYS_PER_BLOCK})) AS start",
    )
    code_sql = decoy_code_sql(
        seeded_random_sql(seed, "request_id", "decoy_no", "place")
    )
    return (
        blocks.repartition(
            get_shuffle_partitions(requests_with_counts.sparkSession),
            "request_id",
            "start",
        )
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {DECOYS_PER_BLOCK}, n_decoys) - 1)) AS decoy_no",
        )
        .selectExpr(
            "request_id",
            f"{sql_string_literal(DECOY_ID)} AS id",
            f"transform(slice(places, 2, size(places)), place -> {code_sql}) AS codes",
        )
    )


def encode_csv_line(secret: str | None = None) -> Column:
    """Format a row's ``id`` and the digests of its ``codes`` as a CSV line."""
    return F.concat_ws(
        ",",
        as_field(F.col("id")),
        F.transform("codes", lambda code: digest(code, secret)),
    )

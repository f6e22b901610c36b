"""Owner-side jobs that prepare and publish an encoded table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, is_usable
from phonolink.model import ATTRIBUTES, ID, ROW_INDEX, ROW_NO
from phonolink.operators.decoys import validate_noise, top_up_decoys
from phonolink.operators.encoding import (
    encode_dataset,
    obscure_order,
    expand_signature_to_digests,
)
from phonolink.operators.ordering import with_row_number
from phonolink.operators.privacy import with_id_counts, with_tokens
from phonolink.operators.records import (
    get_attribute_columns,
    filter_without_pushdown,
    require_columns,
    select_unusable_records,
)
from phonolink.operators.validation import detect_id_column, validate_digests
from phonolink.runtime import materialize
from phonolink.sources.csv_files import compact_csv, read_deliveries, read_records
from phonolink.sources.files import HadoopFiles
from phonolink.sources.tables import write_table, write_tables
from phonolink.sources.workspace import exchange_path, read_encoded, write_encoded


def encode_file(
    spark: SparkSession,
    source: str,
    workspace: str,
    id_col: str,
    noise: int,
    columns: Sequence[str] | None = None,
    seed: str | None = None,
    secret: str | None = None,
    multiline: bool = False,
    exchange_file: bool = False,
    lifelike: bool = False,
    standardize: bool = False,
    compress: bool = False,
) -> None:
    """Encode a CSV of person records and overwrite the workspace's published table.

    If ``exchange_file`` is set or an exchange file already exists, the same rows are also written, in the same
    order, to a single file. See ``write_encoded`` for ``compress`` and ``encode_dataset`` for the other options.
    Invalid arguments, a missing source or mismatched headers in a source directory raise before anything is written.
    """
    validate_noise(noise)
    read_source = (
        read_deliveries if HadoopFiles(spark).is_folder(source) else read_records
    )
    records_df = read_source(spark, source, multiline)
    encoded_df = encode_dataset(
        records_df, id_col, noise, columns, seed, secret, lifelike, standardize
    )
    write_encoded(encoded_df, workspace, exchange_file, compress)


def publish_exchange_file(
    spark: SparkSession,
    workspace: str,
    by: str | None = None,
    id_col: str | None = None,
) -> DataFrame:
    """Compact the published table into a single file sorted by the attribute ``by``, or by a random attribute.

    Returns the file's records with their ``line_position``.
    """
    encoded_df = read_encoded(spark, workspace).drop(ROW_INDEX)
    numbered_df = with_row_number(
        obscure_order(encoded_df, id_col or detect_id_column(encoded_df), by=by),
        "line_position",
    )
    compact_csv(numbered_df.drop("line_position"), exchange_path(workspace))
    return numbered_df


def raise_noise(
    published_df: DataFrame,
    workspace: str,
    id_col: str,
    noise: int,
    seed: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Republish a table with enough decoys mixed in to reach ``noise``. Returns its rows with an ``is_new`` flag.

    The rows are materialized first, so it is safe to overwrite the ``workspace`` that ``published_df`` is read from.
    """
    with_decoys_df = materialize(
        top_up_decoys(published_df, id_col, noise, seed, secret)
    )
    write_encoded(obscure_order(with_decoys_df.drop("is_new"), id_col, seed), workspace)
    return with_decoys_df


def quarantine_incomplete(
    records_df: DataFrame, output_dir: str, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Split records into ``complete`` and ``quarantine`` tables. Returns the quarantined rows with their reasons."""
    written_tables = write_tables(
        output_dir,
        complete=records_df.filter(is_usable(attributes)),
        quarantine=select_unusable_records(records_df, attributes),
    )
    return written_tables["quarantine"]


def quarantine_damaged(
    encoded_df: DataFrame, output_dir: str, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Split an encoded table into ``accepted`` and ``quarantine``. Returns all rows with their validation flags."""
    validated_df = validate_digests(encoded_df, attributes)
    is_valid = F.col("is_valid")
    written_tables = write_tables(
        output_dir,
        accepted=filter_without_pushdown(validated_df, is_valid),
        quarantine=filter_without_pushdown(validated_df, ~is_valid),
    )
    return written_tables["accepted"].union(written_tables["quarantine"])


def mask_record_ids(
    encoded_df: DataFrame, workspace: str, map_path: str, secret: str, id_col: str = ID
) -> DataFrame:
    """Publish a table with its IDs replaced by opaque tokens, and write and return the private token-to-ID mapping.

    Tokens are derived from the ``row_no`` column or, if it is absent, from row positions. The published rows are
    sorted by token, so that their order does not leak information either.
    """
    require_columns(encoded_df, [id_col], "the encoded table")
    tokenized_df = with_tokens(
        (
            encoded_df
            if ROW_NO in encoded_df.columns
            else with_row_number(encoded_df, ROW_NO)
        ),
        secret,
        id_col,
    )
    token_map_df = write_table(
        tokenized_df.select(ROW_NO, cell(id_col), "is_decoy", "token"), map_path
    )
    public_df = tokenized_df.select(
        "token", *map(cell, get_attribute_columns(encoded_df.drop(ROW_NO), id_col))
    )
    write_encoded(public_df.orderBy("token"), workspace)
    return token_map_df


def publish_common_keys(
    records_df: DataFrame,
    columns: Sequence[str],
    k: int,
    output_dir: str,
    secret: str | None = None,
) -> DataFrame:
    """Write and return a k-anonymous encoded ``extract``, in which at least ``k`` IDs share each key.

    Records whose key has fewer than ``k`` IDs are written to the private ``withheld`` table.
    """
    with_counts_df = expand_signature_to_digests(
        materialize(with_id_counts(records_df, columns)), columns, secret
    )
    written_tables = write_tables(
        output_dir,
        extract=with_counts_df.filter(F.col("n_ids") >= k).drop(ROW_NO),
        withheld=with_counts_df.filter(F.col("n_ids") < k),
    )
    return written_tables["extract"]

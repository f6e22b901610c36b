"""Encode plaintext attributes as phonetic codes and digests, and build the table that an owner publishes."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, has_real_id, is_present, is_usable
from phonolink.functions.digests import digest, is_digest
from phonolink.functions.phonetic import (
    code_columns,
    codes_at,
    phonetic_code,
    phonetic_signature,
)
from phonolink.functions.text import standardize_text
from phonolink.model import ATTRIBUTES
from phonolink.operators.decoys import (
    add_decoys,
    validate_noise,
    make_decoys,
    make_lifelike_decoys,
    resolve_seed,
)
from phonolink.operators.ordering import repartition_even_ranges, sort_evenly
from phonolink.operators.records import (
    get_attribute_columns,
    filter_without_pushdown,
    require_columns,
    select_usable_records,
)
from phonolink.operators.skew import ROWS_PER_TASK
from phonolink.runtime import materialize, num_tasks_for_rows


def _replace_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[str], Column]
) -> DataFrame:
    require_columns(df, columns)
    return df.select(
        *[
            transform(name).alias(name) if name in columns else cell(name)
            for name in df.columns
        ]
    )


def phonetic_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value in ``columns`` with its Soundex code."""
    return _replace_columns(df, columns, phonetic_code)


def digest_columns(
    df: DataFrame, columns: Sequence[str], secret: str | None = None
) -> DataFrame:
    """Replace each value in ``columns`` with the digest of its text."""
    return _replace_columns(df, columns, lambda name: digest(cell(name), secret))


def flag_digests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value in ``columns`` with whether it matches the digest format. Nulls are preserved."""
    return _replace_columns(df, columns, lambda name: is_digest(cell(name)))


def encode_attributes(
    df: DataFrame, id_col: str, secret: str | None = None
) -> DataFrame:
    """Replace each attribute with the digest of its phonetic code, preserving column names, column order and the ID."""
    attributes = get_attribute_columns(df, id_col)
    return digest_columns(phonetic_codes(df, attributes), attributes, secret)


def encode_records(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str] | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Encode the usable records as ID and digests, without decoys. Requires no shuffle and supports streaming."""
    return encode_attributes(select_usable_records(df, id_col, columns), id_col, secret)


def choose_sort_attribute(attributes: Sequence[str], seed: str | None) -> str:
    """Pick a random attribute to sort by. The ID is excluded because sorting by it would group the decoys together."""
    seed_hash = hashlib.sha256(f"{resolve_seed(seed)}:order".encode()).hexdigest()
    return attributes[int(seed_hash[:8], 16) % len(attributes)]


def obscure_order(
    df: DataFrame, id_col: str, seed: str | None = None, by: str | None = None
) -> DataFrame:
    """Sort an encoded table to hide the source order and interleave the decoys.

    Rows are sorted ascending by the attribute ``by`` (a random one by default), then by the others, then by ID.
    """
    require_columns(df, [id_col])
    attributes = get_attribute_columns(df, id_col)
    if not attributes or (by is not None and by not in attributes):
        raise ValueError(f"cannot sort by {by!r}: the attributes are {attributes}")
    sort_attribute = by or choose_sort_attribute(attributes, seed)
    return sort_evenly(
        df,
        [cell(name) for name in dict.fromkeys([sort_attribute, *attributes, id_col])],
    )


def encode_dataset(
    df: DataFrame,
    id_col: str,
    noise: int,
    columns: Sequence[str] | None = None,
    seed: str | None = None,
    secret: str | None = None,
    lifelike: bool = False,
    standardize: bool = False,
) -> DataFrame:
    """Encode raw records as the table that an owner publishes.

    Keeps the usable records, adds ``noise`` decoys per 100 records, replaces each attribute with the digest
    of its phonetic code and sorts by one random attribute, breaking ties randomly. ``secret`` enables keyed
    digests, and ``lifelike`` samples decoys from the real code frequencies. ``standardize`` first strips accents,
    spaces and punctuation from the attributes; both owners must use the same setting.

    The source is read once; counting and sorting use a materialized table of its codes. Each attribute is
    shuffled as a four-character code, and each task sorts a bounded number of rows.
    """
    validate_noise(noise)
    seed = resolve_seed(seed)
    records = select_usable_records(df, id_col, columns)
    attributes = get_attribute_columns(records, id_col)
    sort_attribute = choose_sort_attribute(attributes, seed)
    if standardize:
        cleaned = _replace_columns(
            records, attributes, lambda name: standardize_text(cell(name))
        )
        records = filter_without_pushdown(cleaned, is_present(*attributes))
    codes = materialize(phonetic_codes(records, attributes), "zstd")
    n_records = codes.count()

    generate_decoys = make_lifelike_decoys if lifelike else make_decoys
    with_decoys = add_decoys(
        codes, generate_decoys(codes, id_col, noise, seed, n_records)
    )
    packed = with_decoys.select(
        cell(id_col).alias("_id"), F.concat(*map(cell, attributes)).alias("signature")
    )
    col_exprs = {id_col: F.col("_id")} | {
        name: codes_at([position]) for position, name in enumerate(attributes)
    }
    sort_keys = {
        "_lead": digest(col_exprs[sort_attribute], secret),
        "_lot": F.xxhash64(F.lit(seed), *map(col_exprs.get, with_decoys.columns)),
    }
    n_rows = n_records * (100 + noise) // 100
    n_partitions = max(
        num_tasks_for_rows(df.sparkSession, n_rows), n_rows // ROWS_PER_TASK + 1
    )
    ordered = (
        repartition_even_ranges(packed, list(sort_keys.values()), n_partitions)
        .withColumns(sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    col_exprs[sort_attribute] = F.col("_lead")
    unpacked = ordered.select(
        *[col_exprs[name].alias(name) for name in with_decoys.columns]
    )
    return digest_columns(
        unpacked, [name for name in attributes if name != sort_attribute], secret
    )


def with_signature(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Replace the attribute columns with a single ``signature`` column of their concatenated phonetic codes."""
    require_columns(df, attributes)
    other_cols = [cell(name) for name in df.columns if name not in attributes]
    return df.select(*other_cols, phonetic_signature(attributes).alias("signature"))


def sign_usable(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Compute the phonetic signatures of the rows with a valid ID and no missing attributes."""
    return with_signature(df.filter(is_usable(attributes)), attributes)


def sign_rows_with_valid_id(
    df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute the phonetic signatures of all rows with a valid ID, including those with missing attributes."""
    return with_signature(df.filter(has_real_id()), attributes)


def expand_signature_to_digests(
    df: DataFrame, attributes: Sequence[str] = ATTRIBUTES, secret: str | None = None
) -> DataFrame:
    """Replace ``signature`` with one digest column per attribute, at the same column position."""
    position = df.columns.index("signature")
    codes = df.select(
        *df.columns[:position], *code_columns(attributes), *df.columns[position + 1 :]
    )
    return digest_columns(codes, attributes, secret)

"""Digest validation and ID column detection for encoded tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, is_present, sql_string_literal, quoted
from phonolink.functions.digests import is_digest
from phonolink.model import ATTRIBUTES, ID, ROW_INDEX
from phonolink.operators.encoding import flag_digests
from phonolink.operators.records import as_strings, sample_records


def validate_digests(
    encoded: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID
) -> DataFrame:
    """Add an ``<attribute>_ok`` flag per attribute, and ``is_valid`` if all flags are true and the ID is present."""
    flags = {f"{name}_ok": is_digest(cell(name)) for name in attributes}
    all_valid = F.expr(" AND ".join(f"{quoted(flag)} IS TRUE" for flag in flags))
    return encoded.withColumns(flags).withColumn(
        "is_valid", is_present(id_col) & all_valid
    )


def profile_digests(encoded: DataFrame) -> DataFrame:
    """Return each column's value count and digest count, and whether it is the ID column.

    The query fails with a descriptive error if the table has values but all of them are digests.
    """
    columns = encoded.drop(ROW_INDEX).columns
    profiles_sql = ", ".join(
        f"""struct({sql_string_literal(name)} AS column_name, {column_no} AS column_no,
            count({quoted(name)}) AS n_values, count_if({quoted(name)}) AS n_digests)"""
        for column_no, name in enumerate(columns, start=1)
    )
    first_cleartext_sql = (
        "get(filter(profiles, p -> p.n_digests < p.n_values), 0).column_no"
    )
    fallback_sql = f"IF(exists(profiles, p -> p.n_values > 0), raise_error({sql_string_literal(_missing_id_message(columns))}), 0)"
    return (
        flag_digests(as_strings(encoded), columns)
        .selectExpr(f"array({profiles_sql}) AS profiles")
        .selectExpr(
            "inline(profiles)",
            f"coalesce({first_cleartext_sql}, {fallback_sql}) AS id_column_no",
        )
        .selectExpr(
            "*",
            "n_values = n_digests AS all_digests",
            "column_no = id_column_no AS is_id",
        )
        .drop("id_column_no")
    )


def _missing_id_message(columns: Sequence[str]) -> str:
    return f"cannot detect the ID column: {columns} hold nothing but digests and nulls"


def _find_first_cleartext_column(flags: DataFrame) -> str | None:
    """Collect a small ``flag_digests`` result and return the first column with a false flag, if any."""
    rows = flags.collect()
    return next(
        (name for name in flags.columns if any(row[name] is False for row in rows)),
        None,
    )


def detect_id_column(encoded: DataFrame, sample_rows: int = 100) -> str:
    """Return the first column, excluding any row index, that contains a non-null value that is not a digest.

    The result is exact for the whole table. One cleartext value in the first ``sample_rows`` rows confirms
    a column, so only the columns before it need a full scan, and usually there are none.
    """
    string_df = as_strings(encoded.drop(ROW_INDEX))
    columns = string_df.columns
    flags = flag_digests(string_df, columns)
    id_col = _find_first_cleartext_column(sample_records(flags, sample_rows))
    if columns_to_scan := (
        columns if id_col is None else columns[: columns.index(id_col)]
    ):
        id_col = (
            _find_first_cleartext_column(
                flags.agg(
                    *[F.bool_and(cell(name)).alias(name) for name in columns_to_scan]
                )
            )
            or id_col
        )
    if id_col is None:
        raise ValueError(_missing_id_message(columns))
    return id_col

"""Helpers for referencing columns by exact name, and predicates that check whether a row can be encoded.

A value is *missing* if it is null or empty; whitespace and the strings ``NA`` and ``null`` count as present.
The predicates never evaluate to null, and all of them support predicate pushdown to Parquet scans.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from phonolink.model import ATTRIBUTES, DECOY_ID, ID


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. CSV headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return ``text`` as a SQL literal, hex-encoded if it has special characters so parser settings cannot affect it."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w -]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def cell(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return F.expr(quoted(name))


def _present_sql(columns: Sequence[str]) -> str:
    return " AND ".join(
        f"{name} IS NOT NULL AND {name} <> ''" for name in map(quoted, columns)
    )


def is_present(*columns: str) -> Column:
    """Return true if all the given string columns are non-null and non-empty."""
    return F.expr(_present_sql(columns))


def is_decoy(id_col: str = ID) -> Column:
    """Return true if the row has the reserved decoy ID."""
    return F.expr(f"string({quoted(id_col)}) <=> {sql_string_literal(DECOY_ID)}")


def has_real_id(id_col: str = ID) -> Column:
    """Return true if the ID is present and is not the reserved decoy ID."""
    return is_usable((), id_col)


def is_usable(attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID) -> Column:
    """Return true if the row has a non-decoy ID and no missing attributes."""
    return F.expr(
        f"{_present_sql([id_col, *attributes])} AND {quoted(id_col)} <> {sql_string_literal(DECOY_ID)}"
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )

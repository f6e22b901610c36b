"""Column selection and row filtering for job inputs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from phonolink.functions.cells import (
    cell,
    is_decoy,
    is_present,
    is_usable,
    concat_matching_names,
    quoted,
)
from phonolink.model import ATTRIBUTES, DECOY_ID, ID, ROW_INDEX

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def require_columns(
    df: DataFrame, names: Iterable[str], table_label: str = "the table"
) -> None:
    """Raise ``ValueError`` if any of ``names`` is not an exact column name in ``df``."""
    columns = df.columns
    missing_cols = [name for name in names if name not in columns]
    if missing_cols:
        raise ValueError(f"unknown columns {missing_cols}: {table_label} has {columns}")


def get_attribute_columns(df: DataFrame, id_col: str) -> list[str]:
    """Return all column names except the ID and the row index."""
    return [name for name in df.columns if name not in (id_col, ROW_INDEX)]


def select_attributes(
    df: DataFrame, id_col: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select the ID and the given attributes (all by default), in schema order."""
    attribute_cols = (
        get_attribute_columns(df, id_col)
        if columns is None
        else [name for name in columns if name != id_col]
    )
    require_columns(df, [id_col, *attribute_cols])
    if not attribute_cols:
        raise ValueError("choose at least one attribute besides the ID")
    fields = [
        field
        for field in df.schema
        if field.name == id_col or field.name in attribute_cols
    ]
    nested_cols = [
        field.name for field in fields if isinstance(field.dataType, _NESTED_TYPES)
    ]
    if nested_cols:
        raise ValueError(f"nested columns {nested_cols} cannot be encoded")
    return df.selectExpr(*[quoted(field.name) for field in fields])


def as_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string so that real rows and decoys share one schema."""
    return df.selectExpr(
        *[f"CAST({name} AS STRING) AS {name}" for name in map(quoted, df.columns)]
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or an empty string in any column, since CSV cannot distinguish the two."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    non_null_df = df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in df.columns)
    )
    return non_null_df.filter(is_present(*string_cols)) if string_cols else non_null_df


def drop_decoys(df: DataFrame, id_col: str) -> DataFrame:
    """Drop the rows whose ID is the reserved decoy ID or null."""
    return df.filter(cell(id_col).cast("string") != DECOY_ID)


def select_usable_records(
    df: DataFrame, id_col: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select the ID and the given attributes as strings, dropping incomplete rows and decoys."""
    return drop_decoys(
        drop_incomplete(as_strings(select_attributes(df, id_col, columns))), id_col
    )


def select_unusable_records(
    df: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID
) -> DataFrame:
    """Return the full rows that encoding rejects, with the reasons in ``missing_columns`` and ``reserved_id``."""
    missing_cols = concat_matching_names(
        {name: ~is_present(name) for name in (id_col, *attributes)}
    )
    return df.filter(~is_usable(attributes, id_col)).withColumns(
        {"missing_columns": missing_cols, "reserved_id": is_decoy(id_col)}
    )


def align_id(df: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """Rename the ID column so that two tables can be joined on it."""
    require_columns(df, [from_col])
    if to_col != from_col and to_col in df.columns:
        raise ValueError(
            f"cannot rename {from_col!r}: the table already has a column {to_col!r}"
        )
    return df.withColumnRenamed(from_col, to_col)


def release_columns(df: DataFrame, id_col: str, keep_id: bool = True) -> DataFrame:
    """Drop the columns the other owner must not see: the row index and, unless ``keep_id`` is set, the ID."""
    return df.drop(ROW_INDEX) if keep_id else df.drop(ROW_INDEX, id_col)


def sample_records(df: DataFrame, n: int = 1) -> DataFrame:
    """Return the first ``n`` rows as a cheap sample. The result is deterministic only if ``df`` is sorted."""
    return df.limit(n)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown, for conditions on expensive derived columns.

    The optimizer pushes a filter below the projection that computes its columns, which recomputes them
    for every reference. It leaves an explode in place.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_owners(owner_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union several owners' tables, tagging each row with its ``owner_code``."""
    return union_all(
        df.select(F.lit(code).alias("owner_code"), "*")
        for code, df in owner_dfs.items()
    )


def unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``attributes`` to long format: the ``keep`` columns, ``attribute`` (the column name) and ``value``."""
    return df.unpivot(
        list(keep), [cell(name) for name in attributes], "attribute", "value"
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate instead of a window, so partial aggregation shuffles only one row per key from each task.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*").select(*df.columns)

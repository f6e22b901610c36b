"""Helpers for comparing a DataFrame with the result of a query's reference SQL in DuckDB."""

import inspect
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from phonolink.queries.index import get_query_registry

QUERIES = get_query_registry()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def _sorted_rows(table):
    """Return sorted rows with timestamps cast to integers. The sort key omits floats so rounding cannot affect order."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*[column.to_pylist() for column in columns])
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_matches_sql(df, query_name, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = connection.sql(SQL_STATEMENTS[query_name]).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )

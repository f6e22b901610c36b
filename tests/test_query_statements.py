"""Check each query against its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.statements import QUERIES, SQL_STATEMENTS, assert_matches_sql

CASES = [
    (name, tables) for name in SQL_STATEMENTS for tables in ("small_dir", "odd_dir")
]
CASES += [(name, "empty_dir") for name in QUERIES]


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, name, data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since query planning dominates runtime on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, tables): pool.submit(
                check, spark, name, request.getfixturevalue(tables)
            )
            for name, tables in [(case["name"], case["tables"]) for case in cases]
        }


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()

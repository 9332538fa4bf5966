"""Tests that each query with equivalent SQL returns the same result as that SQL in DuckDB."""

import pytest

from fuelmart.registry import discover_queries, get_equivalent_sql
from tests.comparison import assert_same_table, run_duckdb_query

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["awkward_dir", "small_dir"])
def test_query_matches_equivalent_sql(spark, request, dataset, name):
    query = QUERIES[name]
    data_dir = request.getfixturevalue(dataset)
    expected = run_duckdb_query(get_equivalent_sql(query), data_dir)
    assert_same_table(query(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_equivalent_sql_returns_rows_on_edge_case_dataset(awkward_dir, name):
    assert run_duckdb_query(get_equivalent_sql(QUERIES[name]), awkward_dir).num_rows > 0

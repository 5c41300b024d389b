"""Tests that every query with a SQL equivalent returns the same rows as that SQL run in DuckDB."""

import pytest

from gevel.catalog import discover_queries
from gevel.equivalent_sql import get_equivalent_sql
from tests.compare import assert_same_rows, connect_duckdb

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_query_matches_equivalent_sql(result_of, data_dir, query):
    expected = connect_duckdb(data_dir).sql(get_equivalent_sql(query)).to_arrow_table()
    actual = result_of(query)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)

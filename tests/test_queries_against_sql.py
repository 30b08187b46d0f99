"""Test that every query with a reference SQL statement returns exactly the same rows as that statement."""

import pytest

from stayhouse.catalog import all_queries, get_query_sql
from tests.support.tables import assert_rows_equal, run_sql

SQL_BY_QUERY = {
    name: statement
    for name, query in all_queries().items()
    if (statement := get_query_sql(query))
}


@pytest.mark.parametrize(
    "answer, statement",
    list(SQL_BY_QUERY.items()),
    indirect=["answer"],
    ids=SQL_BY_QUERY,
)
def test_query_matches_reference_sql(answer, statement, data_dir):
    assert_rows_equal(answer, run_sql(statement, data_dir))

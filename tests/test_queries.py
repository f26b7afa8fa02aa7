"""Tests that every built-in query with an exact result matches its equivalent SQL."""

import pytest

from tests.comparing import assert_matches_sql
from tillworks.plans.index import all_queries, equivalent_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_typical_data(spark, small_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, small_dir),
        equivalent_sql(QUERIES_WITH_SQL[name]),
        small_dir,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_large_data_plans(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, odd_dir),
        equivalent_sql(QUERIES_WITH_SQL[name]),
        odd_dir,
    )

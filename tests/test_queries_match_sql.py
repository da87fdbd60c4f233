"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from linkrank.cli.queries import discover_queries
from linkrank.queries import (
    links_sql,
    ranking_sql,
    runs_sql,
    storage_sql,
    structure_sql,
)
from tests.support import assert_matches_sql, data_dir

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (links_sql, ranking_sql, runs_sql, storage_sql, structure_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_tables(spark, name):
    sample_dir = data_dir("sf0.01")
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), SQL_STATEMENTS[name], sample_dir
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases_with_salted_keys(
    spark, as_if_large, odd_dir, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, SQL_STATEMENTS[name], empty_dir)
    else:
        assert result_df.isEmpty()

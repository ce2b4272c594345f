"""Check that every query with a reference SQL implementation returns the same rows as it."""

import importlib

import pytest

from feedgauge.queries.catalog import all_queries
from tests.support import (
    CLUSTER_SETTINGS,
    assert_same_rows,
    run_queries_concurrently,
    run_sql,
    settings,
)


def get_reference_sql(query):
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


SQL_BY_QUERY = {
    name: sql
    for name, query in all_queries().items()
    if (sql := get_reference_sql(query))
}


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_queries_concurrently(spark, sample_dir, SQL_BY_QUERY)


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_dir):
    with settings(spark, CLUSTER_SETTINGS):
        return run_queries_concurrently(spark, awkward_dir, SQL_BY_QUERY)


def assert_matches_sql(future, data_dir, name):
    columns, rows = future.result()
    expected_columns, expected_rows = run_sql(data_dir, SQL_BY_QUERY[name])
    assert columns == expected_columns
    assert expected_rows
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(on_sample, sample_dir, name):
    assert_matches_sql(on_sample[name], sample_dir, name)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_tables_without_broadcast(
    on_awkward, awkward_dir, name
):
    assert_matches_sql(on_awkward[name], awkward_dir, name)

"""Test that every query with reference SQL exactly matches DuckDB's result on the same tables."""

import pytest

from tests.helpers import assert_matches_sql
from ticketrail.plans.directory import QUERIES, get_reference_sql

parametrize_sql_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in QUERIES.items()
        if get_reference_sql(query)
    ],
)


@pytest.mark.concurrent
@parametrize_sql_queries
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, tiny_slices, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, get_reference_sql(query))


@pytest.mark.concurrent
@parametrize_sql_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, get_reference_sql(query))


@pytest.mark.concurrent
@parametrize_sql_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, get_reference_sql(query))

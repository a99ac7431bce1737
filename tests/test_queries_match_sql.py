"""Tests that every query with reference SQL matches its DuckDB result on the sample, messy and empty datasets."""

import pytest

from ordermart.plans.catalog import discover_queries, load_all_sql
from tests.background import started_cases
from tests.comparison import assert_same_result, connect_duckdb

QUERIES, SQL = discover_queries(), load_all_sql()


@pytest.fixture(scope="module")
def folders(sample_dir, messy_dir, empty_dir):
    return {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def query_results(request, spark, folders):
    with started_cases(
        request, lambda name, data: QUERIES[name](spark, folders[data]).toArrow()
    ) as results:
        yield results


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_query_matches_reference_sql(request, query_results, folders, name, data):
    expected = connect_duckdb(folders[data]).sql(SQL[name])
    assert_same_result(
        query_results[request.node].result(),
        expected,
        ordered="\nORDER BY" in SQL[name],
    )


def test_every_sql_file_has_matching_query():
    assert set(SQL) <= set(QUERIES)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())

"""Test every query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barflow.plans.catalog import QUERIES
from barflow.plans.sql import build_expected_sql, has_sql
from barflow.session import default_settings
from tests.builders import LARGE_DATA_SETTINGS
from tests.compare import assert_same_rows, run_sql

EXACT_QUERIES = [name for name in QUERIES if has_sql(name)]


def run_selected_queries(request, spark, input_dir):
    """Run the queries for all selected tests that use the calling fixture, concurrently since each is small."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def realistic_results(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with default_settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_sql_on_realistic_data(realistic_results, data_dir, name):
    assert_same_rows(
        realistic_results[name].result(), run_sql(build_expected_sql(name), data_dir)
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_sql_on_edge_cases_with_large_data_plans(
    awkward_results, awkward_dir, name
):
    expected = run_sql(build_expected_sql(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(awkward_results[name].result(), expected)

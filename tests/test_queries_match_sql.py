"""Check that each query expressible in SQL returns the same rows as its DuckDB reference statement.

Each query runs on the sample dataset and on the edge-case dataset. The latter uses a low skew
threshold so that even tiny groups are treated as oversized.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparison import assert_same_rows, run_sql
from tidebook.operators.hot_groups import MIN_SLICE_ROWS_SETTING
from tidebook.queries.catalog import all_queries

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def assert_query_matches_sql(name, session, data_dir):
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](session, data_dir), expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons in a thread pool, since one small query leaves cores idle."""
    skew_session = spark.newSession()
    skew_session.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    datasets = {
        "sample": (spark, sample_dir),
        "edge_cases": (skew_session, awkward_dir),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(assert_query_matches_sql, case[0], *datasets[case[1]])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "edge_cases"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_statement(comparisons, name, dataset):
    comparisons[name, dataset].result()


def test_only_search_and_approximate_queries_lack_reference_sql():
    assert QUERIES.keys() - STATEMENTS.keys() == {
        "anomaly_scores",
        "approx_change_quantiles",
        "approx_long_profile",
        "chart_downsample",
        "composition_clusters",
        "trend_breakpoints",
    }

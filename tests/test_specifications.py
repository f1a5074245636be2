"""Check that each named query with reference SQL matches the result DuckDB computes from that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql, load_reference_sql
from tremorlake.plans.registry import named_queries

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if load_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    tests = (
        item
        for item in request.session.items
        if item.originalname == test_query_matches_its_sql.__name__
    )
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: query(spark, data_dir).toArrow(), QUERIES_WITH_SQL[name]
        )
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(results, data_dir, name):
    assert_same_table(
        results[name].result(),
        run_sql(load_reference_sql(QUERIES_WITH_SQL[name]), data_dir),
    )


def test_only_implementation_dependent_queries_lack_reference_sql():
    assert named_queries().keys() - QUERIES_WITH_SQL.keys() == {
        "approx_distinct_places",
        "approx_median",
        "approx_percentiles",
        "approx_top_places",
        "blast_classifier",
        "daily_count_forecast",
        "epicentre_clusters",
        "feed_to_topic",
        "highlight_documents",
        "message_encode",
        "tsunami_flag_model",
    }

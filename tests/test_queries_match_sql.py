"""Test each SQL-expressible query against its reference SQL, using the input tables with edge-case rows added."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kickcast.cli import QUERIES
from kickcast.queries import (
    features_sql,
    ingest_sql,
    scoring_sql,
    serving_sql,
    standings_sql,
    streams_sql,
    traces_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    name.lower(): sql
    for module in (
        ingest_sql,
        features_sql,
        scoring_sql,
        serving_sql,
        traces_sql,
        standings_sql,
        streams_sql,
    )
    for name, sql in vars(module).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Return a future per selected query. Queries run concurrently because a single one leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, odd_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, odd_dir, name):
    expected = run_sql(SQL_BY_QUERY[name], odd_dir)
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)

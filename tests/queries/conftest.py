"""Fixtures that run the queries under test."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bathecast.queries.directory import QUERIES
from tests.support.rows import collect_records


@pytest.fixture(scope="session")
def running_queries(spark, folder, request):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    query_names = dict.fromkeys(
        mark.args[0]
        for item in request.session.items
        for mark in item.iter_markers("query")
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: collect_records(query(spark, folder)), QUERIES[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, request) -> list[dict]:
    """Return the rows of the query named in the test's `query` marker."""
    return running_queries[request.node.get_closest_marker("query").args[0]].result()

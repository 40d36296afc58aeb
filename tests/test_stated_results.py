"""Check every query that has reference SQL against that SQL, using a snapshot of edge cases."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.compare import assert_same_rows, run_reference_sql
from tidebook import plain_sql

PACKAGES = (
    "plans",
    "revisions",
    "streaming",
    "models",
    "quality",
    "serving",
    "analytics",
)
QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in inspect.getmembers(
        import_module(f"tidebook.{package}.queries"), inspect.isfunction
    )
    if plain_sql.has_statement(name)
}


@pytest.fixture(scope="module")
def results(request, spark, awkward) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query is too small to saturate the cores."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, awkward).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, results, awkward):
    expected = run_reference_sql(awkward, name)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)

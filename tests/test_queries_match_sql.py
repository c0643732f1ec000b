"""Tests that every query with a plain SQL equivalent returns the same rows as that SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfwork.queries import all_queries
from tests.support import to_rounded_multiset, run_sql

QUERIES = all_queries()


def get_sql_statement(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), name.upper(), None
    )


STATEMENTS = {
    name: get_sql_statement(name) for name in QUERIES if get_sql_statement(name)
}
ORDERED_QUERIES = (
    "archive_download_summary",
    "books_per_language",
    "search_ranked",
    "top_books_by_downloads",
)


@pytest.fixture(scope="module", params=["sf0.001", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected query, keyed by name.

    The queries run concurrently because none of them saturates the cores at this data size.
    """

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df.columns, df.collect()

    selected_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_sql(name, data_dir, results):
    expected_columns, expected_rows = run_sql(data_dir, STATEMENTS[name])
    columns, rows = results[name].result()
    assert columns == expected_columns
    assert to_rounded_multiset(rows) == to_rounded_multiset(expected_rows)
    if name in ORDERED_QUERIES:
        assert rows == expected_rows

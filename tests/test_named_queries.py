"""Test each named query against its reference SQL on sample, messy and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from runwatch.plans import load_equivalent_sql, discover_queries
from tests.comparison import assert_tables_equal, connect_duckdb

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_equivalent_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
FOLDER_FIXTURES = ["small_folder", "messy_folder", "empty_folder"]


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected test case to a future. Small queries are latency-bound, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                lambda name, folder: QUERIES[name](spark, folder).toArrow(),
                case["name"],
                request.getfixturevalue(case["folder"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", FOLDER_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, folder):
    expected = (
        connect_duckdb(request.getfixturevalue(folder))
        .sql(load_equivalent_sql(name))
        .to_arrow_table()
    )
    assert_tables_equal(results[name, folder].result(), expected)
    if folder == "messy_folder":
        assert expected.num_rows > 0


@pytest.mark.parametrize("folder", ["empty_folder"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_accept_empty_tables(results, name, folder):
    assert results[name, folder].result().num_rows == 0

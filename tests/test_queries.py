"""Test catalogue queries against their SQL definitions and on empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from earshot.queries import catalogue
from earshot.queries.definitions import has_definition
from tests.compare import assert_same, run_definition, values

QUERIES = catalogue()


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a small query leaves cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
def test_query_matches_sql_definition(request, results, name, folder):
    expected = run_definition(name, request.getfixturevalue(folder))
    assert expected.num_rows > 0
    assert_same(results[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, name, folder):
    result = results[name, folder].result()
    if name == "quality_report":
        assert (
            values(result, "failures", "rows_checked", "passed") == [(0, 0, True)] * 7
        )
    else:
        assert result.num_rows == 0

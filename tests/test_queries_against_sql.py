"""Test that every exact query matches its reference SQL definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from countinghouse.queries.definitions import list_definition_names, load_definition
from countinghouse.queries.directory import QUERIES
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_definition(name), data_dir
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in list_definition_names() if name in QUERIES]
)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()

"""Setup for comparing exact queries with independent reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cinefold.queries import estimates, learning
from cinefold.queries.registry import QUERIES

APPROXIMATE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (estimates.__name__, learning.__name__)
]
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]


@pytest.fixture(scope="module")
def folders(small_dir, awkward_dir, empty_dir):
    return {"ordinary": small_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected tests' queries, run concurrently since one small query leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0

"""Every query expressible in SQL must return exactly the same rows as its reference SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from ledgermatch.plans.catalog import all_queries
from tests.support import as_if_large, to_multiset, run_sql


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["awkward_dir", "small_dir"])
def runs(spark, request):
    """Run the selected queries concurrently and yield the data directory and futures by query name.

    Each query gets its own Spark session. On the edge-case tables (``awkward_dir``), keys are
    salted and groups are split as they would be at scale.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["runs"] == request.param]

    def run_query(name):
        return QUERIES_WITH_SQL[name](spark.newSession(), data_dir).toArrow()

    with as_if_large() if request.param == "awkward_dir" else nullcontext():
        with ThreadPoolExecutor(5) as pool:
            yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
            pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, name):
    data_dir, futures = runs
    expected = run_sql(get_reference_sql(QUERIES_WITH_SQL[name]), data_dir)
    actual = futures[name].result()

    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)

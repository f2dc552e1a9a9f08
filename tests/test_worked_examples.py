"""Test each query against hand-calculated results for its edge cases."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgermatch.plans.catalog import all_queries
from tests.support import to_multiset, write_tables
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected queries concurrently on separate input tables and yield futures by name."""

    def run_query(name, folder):
        data_dir = write_tables(folder, **EXAMPLES[name].tables)
        return all_queries()[name](spark.newSession(), data_dir).toArrow()

    cases = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in cases]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp("tables"))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    _, columns, expected_rows = EXAMPLES[name]

    assert to_multiset(results[name].result().select(columns)) == Counter(expected_rows)

"""Tests that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tickerflow.plans import discover_queries
from tickerflow.plans.statements import list_sql_queries, load_statement


@pytest.fixture(scope="module")
def results(spark, request, data_dir, awkward_dir):
    """Yield a future per selected test case. Queries run concurrently because one small query cannot use all cores."""
    dataset_dirs = {"data_dir": data_dir, "awkward_dir": awkward_dir}

    def run_query(name, any_dir):
        return discover_queries()[name](
            spark.newSession(), dataset_dirs[any_dir]
        ).toArrow()

    cases = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(results, request, any_dir, name):
    assert_matches_sql(results[request.node].result(), any_dir, load_statement(name))

"""Check that each query with a SQL equivalent matches DuckDB's result for that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from candleworks.plans.catalog import discover_queries
from candleworks.plans.sql import get_equivalent_sql
from tests.comparing import assert_same_table, run_sql

QUERIES = discover_queries()
SQL = get_equivalent_sql()


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Yield result futures for the selected tests. Queries run concurrently because small ones leave most cores idle."""

    def run_query(name: str, tables_dir: str) -> pa.Table:
        return QUERIES[name](spark, tables_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["folder"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_equivalent_sql(results, request, name, folder):
    assert_same_table(
        results[name, folder].result(),
        run_sql(SQL[name], request.getfixturevalue(folder)),
    )


@pytest.mark.parametrize("folder", ["empty_tables"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_query_without_sql_returns_no_rows_for_empty_input(results, name, folder):
    assert results[name, folder].result().num_rows == 0

"""A ready-made query that writes can be called again on the same output, and then adds nothing."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq

from candleworks.plans.catalog import discover_queries
from candleworks.sinks.database import embedded_database
from tests.comparing import assert_same_table


def accepts_argument(query, argument: str) -> bool:
    return argument in inspect.signature(query).parameters


def count_rows_by_file(output: Path) -> dict[Path, int]:
    return {path: pq.read_metadata(path).num_rows for path in output.rglob("*.parquet")}


def test_a_second_call_returns_the_same_and_writes_no_further_rows(
    spark, odd_tables, tmp_path
):
    def call_twice(query) -> None:
        output = tmp_path / query.__name__
        offered = {"output": str(output), "database": database, "run_id": "twice"}
        destination = {
            name: value
            for name, value in offered.items()
            if accepts_argument(query, name)
        }
        result = query(spark, odd_tables, **destination).toArrow()
        files = count_rows_by_file(output)
        assert_same_table(query(spark, odd_tables, **destination).toArrow(), result)
        assert count_rows_by_file(output) == files != {}, query.__name__

    writing = [
        query
        for query in discover_queries().values()
        if accepts_argument(query, "output")
    ]
    with embedded_database(spark) as database, ThreadPoolExecutor(4) as pool:
        assert list(pool.map(call_twice, writing))

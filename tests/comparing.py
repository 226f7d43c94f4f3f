"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candleworks.sources.tables import INPUT_SCHEMAS


def run_sql(query: str, tables_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in `tables_dir`."""
    with duckdb.connect() as connection:
        for name in filter(query.__contains__, INPUT_SCHEMAS):
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{Path(tables_dir, name)}.parquet'"
            )
        return pa.table(connection.sql(query))


def fetch_sql_rows(query: str, tables_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query and return its rows as tuples."""
    return list(
        zip(*(column.to_pylist() for column in run_sql(query, tables_dir).columns))
    )


def rows_of(frame: DataFrame, *columns: str) -> Counter[tuple]:
    """Collect a DataFrame as a multiset of rows, selecting only `columns` if any are given."""
    return Counter(map(tuple, (frame.select(*columns) if columns else frame).collect()))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        for row_index in np.flatnonzero(~_compare_values(actual[name], expected[name]))[
            :1
        ]:
            raise AssertionError(
                f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, with floats last and at single precision so rounding error does not affect the order."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = table.drop_columns(float_columns)
    for name in float_columns:
        sort_keys = sort_keys.append_column(name, table[name].cast(pa.float32()))
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _compare_values(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(left.type):
        is_equal = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, equal_nan=True
        )
    else:
        is_equal = pc.equal(left, right).fill_null(True).to_numpy()
    return is_equal & pc.equal(left.is_null(), right.is_null()).to_numpy()

"""Helpers for comparing actual and expected job results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from plantfeed.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB over the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in (name for name in SCHEMAS if name in sql):
            table = pq.read_table(f"{data_dir}/{name}.parquet", partitioning=None)
            conn.from_arrow(table).create(name)
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, comparing floats last to tolerate rounding error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_approx_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the column names, types and rows returned by ``sql``."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    assert_same_rows(actual, expected)


def _approx_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

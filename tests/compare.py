"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    return connect_duckdb(data_dir).sql(sql).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    null_flags = [value is None for value in row]
    floats = [
        (math.isnan(x), 0 if math.isnan(x) else x) for x in row if isinstance(x, float)
    ]
    return exact_values, null_flags, floats


def bag(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps normalized to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-8)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame | list
) -> None:
    actual_rows = bag(actual)
    expected_rows = (
        sorted(expected, key=_sort_key) if isinstance(expected, list) else bag(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that `result` matches the output of `sql` in DuckDB, and return the row count."""
    expected = run_duckdb_query(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    return expected.num_rows

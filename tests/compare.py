"""Helpers for comparing DataFrames with each other and with SQL results, ignoring row and column order."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BLOB": "binary"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}', can_have_nan = true)"
        )
    return connection


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sql_records(data_dir: str, query: str) -> list[dict]:
    """Run a SQL query against the tables in ``data_dir`` and return its rows as dictionaries."""
    result = connect(data_dir).sql(query)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def _sort_key(row: dict) -> list[tuple]:
    return [
        (
            value is None,
            f"{value + 0.0:.6e}" if isinstance(value, float) else str(value),
        )
        for _, value in sorted(row.items())
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the records match as multisets, tolerating floating-point error from summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ in {row.keys() ^ expected_row.keys()}"
        diff = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not diff, f"(got, wanted) {diff} in {expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames contain the same rows, including duplicates, in any order."""
    assert_same_records(collect_records(actual), collect_records(expected))


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL query's result."""
    result = connect(data_dir).sql(query)
    expected_types = {
        name: SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for name, duckdb_type in zip(result.columns, result.types, strict=True)
    }
    assert (
        dict(actual.dtypes) == expected_types
    ), f"columns differ in {set(actual.dtypes) ^ expected_types.items()}"
    assert_same_records(collect_records(actual), collect_sql_records(data_dir, query))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan, as ``explain`` would print it."""
    return df._jdf.queryExecution().executedPlan().toString()

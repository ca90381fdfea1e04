"""Helpers for comparing a DataFrame with a DuckDB query result over the same tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from runwatch.plans import load_equivalent_sql, with_shared_ctes


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_duckdb(folder: str | Path, sql: str) -> list[dict]:
    """Run a query in DuckDB and return its rows. The query may reference the library's shared CTEs."""
    return (
        connect_duckdb(folder).sql(with_shared_ctes(sql)).to_arrow_table().to_pylist()
    )


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts. Unlike ``collect``, this returns timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples of several. Nulls sort last."""
    rows = [tuple(record.values()) for record in records(df.select(*columns))]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _count_rows(table: pa.Table) -> Counter:
    return Counter(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def _rows_approx_equal(actual: list[tuple], expected: list[tuple]) -> bool:
    """Compare rows with a tolerance, since floating-point sums depend on the order of summation."""

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def is_close(a, b) -> bool:
        return a == b or (
            isinstance(a, float)
            and isinstance(b, float)
            and isclose(a, b, rel_tol=1e-11)
        )

    pairs = zip(sorted(actual, key=non_float_key), sorted(expected, key=non_float_key))
    return len(actual) == len(expected) and all(
        all(map(is_close, *pair)) for pair in pairs
    )


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "instant" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual_schema = [
        (field.name, _normalize_type(field.type)) for field in actual.schema
    ]
    expected_schema = [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    actual_rows = _count_rows(actual)
    expected_rows = _count_rows(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert _rows_approx_equal(
        extra, missing
    ), f"{len(extra)} unexpected rows such as {extra[:3]}, {len(missing)} missing such as {missing[:3]}"


def assert_equals_sql(df: DataFrame, folder: str, query_name: str) -> None:
    """Assert that ``df`` matches the named query's equivalent SQL, run in DuckDB over ``folder``."""
    assert_tables_equal(
        df.toArrow(),
        connect_duckdb(folder).sql(load_equivalent_sql(query_name)).to_arrow_table(),
    )

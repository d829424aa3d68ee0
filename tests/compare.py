"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from seqlake.sources.tables import SCHEMAS, table_path


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(str(tables_dir), name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def query(tables_dir: str, statement: str) -> pa.Table:
    with connect(tables_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows in sorted order, with timestamps normalized to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(expected)
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    return (
        value.replace(tzinfo=None) - value.utcoffset() if _is_tz_aware(value) else value
    )


def _is_tz_aware(value) -> bool:
    return isinstance(value, datetime) and value.tzinfo is not None


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

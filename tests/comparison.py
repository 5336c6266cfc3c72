"""Helpers for comparing a job's output with a reference result from DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hustings.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def _strip_timezones(table: pa.Table) -> pa.Table:
    naive_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as deterministically sorted tuples, with naive UTC timestamps."""
    table = _strip_timezones(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    columns = [column.to_pylist() for column in table.columns]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that a result contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result's schema and rows match those of a DuckDB query over `data_dir`."""
    actual = _strip_timezones(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    expected = _strip_timezones(run_sql(sql, data_dir))
    assert actual.schema == expected.schema, f"{actual.schema} is not {expected.schema}"
    assert_rows(actual, collect_sorted_rows(expected))

"""Helpers for comparing query results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripcast.schemas import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def _as_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def rows_of(result: DataFrame | pa.Table) -> list[dict]:
    return _as_table(result).to_pylist()


def _sort_key(row: dict) -> tuple:
    """Sort by non-float columns first, so that rounding errors cannot change the order."""
    values = list(row.values())
    exact_key = [repr(None if isinstance(value, float) else value) for value in values]
    return exact_key, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in values
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], absolute: float = 1e-15
) -> None:
    """Assert rows match in any order, with float tolerance of 1e-9 (relative) or ``absolute``."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and row[name] is not None:
                assert math.isclose(row[name], value, abs_tol=absolute), (
                    name,
                    row,
                    expected_row,
                )
            else:
                assert row[name] == value, (name, row, expected_row)


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str, absolute: float = 1e-15
) -> None:
    actual = _as_table(result)
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows_of(actual), rows_of(expected), absolute)

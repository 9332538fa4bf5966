"""Helpers for comparing a query's result with its reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

# Values rounded to nine decimal places may differ in the last digit depending on summation order.
TOLERANCE = 1.5e-9


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same column names, types and rows, ignoring row order."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    rows = [
        zip(*table.to_pydict().values(), strict=True) for table in (actual, expected)
    ]
    assert_same_rows(*rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        matches = actual_row == expected_row or all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value:.6f}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-11, abs_tol=TOLERANCE
        )
    return actual == expected

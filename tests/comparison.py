"""Helpers for comparing job output with expected rows, ignoring row order."""

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from mansard.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps normalised to naive UTC."""

    def normalise_timestamp(value):
        if isinstance(value, datetime.datetime) and value.tzinfo:
            return value.astimezone(datetime.UTC).replace(tzinfo=None)
        return value

    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *[
                map(normalise_timestamp, column.to_pylist())
                for column in arrow_table.columns
            ]
        )
    )


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (1, value) if value is not None else (0,)
        for value in row
        if type(value) is not float
    ]
    rounded_floats = [float(f"{value:.9g}") for value in row if type(value) is float]
    return [value is None for value in row], non_float_keys, rounded_floats


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} should be {get_dtypes(expected)}"
    assert_rows_equal(rows_of(actual), rows_of(expected))

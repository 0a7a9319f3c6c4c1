"""Comparing results as multisets of rows, whichever engine they come from."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from doortally.plans.sql import build_statement
from doortally.schemas import TABLE_SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the source tables of ``folder`` as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = f"{folder}/{name}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return connection


def run_reference_sql(
    name: str, folder: str, select: str = "SELECT * FROM stated"
) -> pa.Table:
    """The result of a named SQL statement, or of a further ``select`` over it."""
    with connect(folder) as connection:
        connection.execute(f"CREATE TEMP TABLE stated AS {build_statement(name)}")
        return connection.sql(select).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Sorted plain rows. Times and dates become numbers, which no time zone or year can upset."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [_temporal_to_numeric(column).to_pylist() for column in table.columns]
    return sorted(zip(*columns, strict=True), key=_row_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """The same columns, types and rows. Doubles may differ in their last digits."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _temporal_to_numeric(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64())
    return column.cast(pa.int32()) if pa.types.is_date(column.type) else column


def _row_sort_key(row: tuple) -> tuple:
    exact = [repr(None if isinstance(value, float) else value) for value in row]
    return exact, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-12)
    return actual == expected

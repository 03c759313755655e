"""Helpers that compare results as multisets of rows, with a tolerance for floating-point summation order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.awkward_tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table found in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(str(path)).create_view(table)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return the result rows."""
    with connect_duckdb(data_dir) as connection:
        return rows(connection.sql(sql).to_arrow_table())


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, in order, with timezone-aware timestamps."""
    table = _to_arrow_table(result)
    return list(
        zip(
            *(
                column.to_pylist()
                for column in (table.select(columns) if columns else table).columns
            )
        )
    )


def assert_same_rows(
    actual: DataFrame | list[tuple],
    expected: DataFrame | list[tuple],
    ordered: bool = False,
):
    """Assert that both inputs contain the same rows, including duplicate counts."""
    actual, expected = (
        rows(side) if isinstance(side, DataFrame) else list(side)
        for side in (actual, expected)
    )
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] or expected[len(actual):])[:3]}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, sql: str, allow_empty: bool = False
):
    """Assert that the result has the same columns, types and rows as DuckDB's output for ``sql``."""
    actual = _to_arrow_table(result)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(rows(actual), rows(expected))
    assert expected.num_rows or allow_empty, "the tables do not exercise the query"


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        # Event timestamps are large and their fractional part matters, so large values get a tighter tolerance.
        tolerance = 1e-15 if abs(wanted) > 9e11 else 1e-9
        return math.isclose(got, wanted, rel_tol=tolerance, abs_tol=1e-11) or (
            got != got and wanted != wanted
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_key = tuple(
        (value is None, value) for value in row if not isinstance(value, float)
    )
    float_mask = tuple(isinstance(value, float) for value in row)
    float_key = tuple(
        (1, 0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    )
    return float_mask, exact_key, float_key

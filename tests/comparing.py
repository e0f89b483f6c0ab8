"""Compare results with expected rows or with SQL, ignoring row order."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "double[]": "array<double>"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        type_names = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = list(
            zip(expected.columns, (_SPARK_TYPE_NAMES.get(t, t) for t in type_names))
        )
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result, expected.fetchall())


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(row) for row in collected), key=_sort_key)


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so that floating-point error cannot misalign rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, type(None)))
    ]
    return exact_values + [
        f"{value:.8e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9) or (
            found != found and wanted != wanted
        )
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted

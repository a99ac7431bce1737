"""Compare a query result with the result of its reference SQL in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        # Parquet statistics exclude NaN, so by default DuckDB assumes the data contains none.
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
        )
    return connection


def assert_same_result(
    actual: pa.Table, expected: duckdb.DuckDBPyRelation, ordered: bool = False
) -> None:
    """Assert that both results have the same column names, types and rows."""
    expected = expected.to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema} is not {expected.schema}"
    assert_same_rows(_rows(actual), _rows(expected), ordered)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, comparing floats with a tolerance of 1e-9."""
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> list:
    """Build a sort key with floats rounded so that floating-point error does not affect row order."""
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]

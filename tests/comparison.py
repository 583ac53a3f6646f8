"""Helpers for comparing Spark results with each other and with their SQL definitions."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from billfold.definitions import inline_dependencies
from billfold.sources.schemas import INPUT_TABLES
from billfold.sources.tables import table_path

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
    "blob": "binary",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(table_path(data_dir, table))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement, which may reference the library's definitions, on a data directory."""
    return connect(data_dir).sql(inline_dependencies(statement))


def fetch_definition_rows(data_dir: str, name: str) -> list[Row]:
    """Run the named SQL definition and return its rows."""
    result = run_sql(data_dir, f"-- uses: {name}\nFROM {name}\n")
    row_factory = Row(*result.columns)
    return [row_factory(*values) for values in result.fetchall()]


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def stored_amount(amount: float | None) -> Decimal | None:
    """Convert a double to the decimal stored in the silver tables, or None if it doesn't fit."""
    return (
        round_to_cents(Decimal(repr(amount)))
        if amount is not None and abs(amount) < 1e16
        else None
    )


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the result has the same columns, types and rows as the SQL statement's output."""
    expected = run_sql(data_dir, statement)
    duckdb_types = [
        str(data_type).lower().replace(", ", ",") for data_type in expected.types
    ]
    assert result.dtypes == list(
        zip(expected.columns, (_DUCKDB_TO_SPARK_TYPES.get(t, t) for t in duckdb_types))
    )
    assert_same_rows(result.collect(), expected.fetchall())


def assert_matches_definition(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the result matches the output of the named SQL definition."""
    assert_matches_sql(result, data_dir, f"-- uses: {name}\nFROM {name}\n")


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for doubles."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _normalize_row(row: tuple) -> tuple:
    return tuple(
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return exact_values, tuple(
        f"{value:.6e}" for value in row if isinstance(value, float)
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted

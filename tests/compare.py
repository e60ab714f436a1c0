"""Helpers for order-independent comparison of job output with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from termtide.plain_sql import with_shared_ctes
from termtide.sources.tables import SCHEMAS, table_path

SQL_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple], *columns: str) -> None:
    actual = rows_of(df, *columns)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in the input directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(input_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def fetch_rows(input_dir: str, query: str) -> list[tuple]:
    """Run a query against the input tables and shared CTEs and return its rows."""
    with connect_duckdb(input_dir) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    with connect_duckdb(input_dir) as connection:
        result = connection.sql(sql)
        assert df.dtypes == [
            (name, SQL_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        assert_rows_equal(df, result.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

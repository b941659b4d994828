"""Assertions that compare Spark results with DuckDB results or explicit expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fleetlens.sources.dataset import TABLES

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_sql(statement: str, data_dir: str | Path) -> list[tuple]:
    """Run a SQL statement on the dataset in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the statement's result in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(sql_type), str(sql_type))
            for sql_type in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} is not {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-13, abs_tol=1e-7)
    return one == other

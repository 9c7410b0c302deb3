"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from colophon.jobs import Job, get_reference_sql
from colophon.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps as timezone-aware datetimes."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal in any order, comparing floats to nine significant digits."""

    def sort_key(row):
        return [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]

    actual_rows = sorted(collect_rows(actual), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def run_definition(job: Job, folder: str) -> duckdb.DuckDBPyConnection:
    """Run a job's reference SQL in DuckDB against the tables in `folder`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection.execute(get_reference_sql(job))


def assert_matches_definition(actual: DataFrame, job: Job, folder: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the job's reference SQL."""
    result = run_definition(job, folder)
    expected_dtypes = [
        (c[0], _SPARK_TYPES.get(str(c[1]), str(c[1]).lower()))
        for c in result.description
    ]
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual, result.fetchall())

"""Helpers for comparing result rows and running the jobs' reference SQL queries in DuckDB."""

import math
import sys
from pathlib import Path

import duckdb

from rostrum.cli import JOBS
from rostrum.schema import TABLE_SCHEMAS

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}


def table_rows(table):
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def rows(df):
    """Collect the rows of a DataFrame as tuples."""
    return table_rows(df.toArrow())


def run_sql(query, data_dir):
    """Run a query in DuckDB against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def _sort_key(row):
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a relative tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df, job_name, data_dir):
    """Assert that a job's result has the same columns, types and rows as its reference SQL. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(SQL_BY_JOB[job_name], data_dir)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(table_rows(actual), table_rows(expected))
    return actual.num_rows

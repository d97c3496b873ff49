"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def open_duckdb(data_dir: object) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in sorted(Path(str(data_dir)).glob("*.parquet")):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        ).fetchall()
    return connection


def run_sql(data_dir: object, sql: str) -> pa.Table:
    with open_duckdb(data_dir) as connection:
        return pa.table(connection.sql(sql))


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, with a tolerance of 1e-9 for floats."""
    assert actual.column_names == expected.column_names
    assert [field.type for field in actual.schema] == [
        field.type for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    if not ordered:
        sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )

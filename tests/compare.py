"""Helpers for comparing a DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ignored_columns: Collection[str] = ()
) -> None:
    """Assert that columns, types and rows match. Only doubles get a tolerance, for summation order."""
    actual = result_df.drop(*ignored_columns).toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(actual.schema, key=lambda column: column.type == pa.float64())
    sort_keys = [(column.name, "ascending") for column in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), f"nulls of {name}"
        )
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype == np.float64:
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, name)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            column.name,
            "timestamp" if pa.types.is_timestamp(column.type) else str(column.type),
        )
        for column in table.schema
    ]


def get_queries_with_sql(
    query_module: ModuleType, sql_module: ModuleType
) -> dict[str, tuple[Callable, str]]:
    """Pair each public query function with the uppercase SQL constant of the same name, if any."""
    return {
        name: (query, getattr(sql_module, name.upper()))
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if not name.startswith("_") and hasattr(sql_module, name.upper())
    }

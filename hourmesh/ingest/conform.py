"""Conform raw values to their storage types."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from hourmesh.schemas import CODE_VARIABLES


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, preserving infinities."""
    return _convert_columns(df, codes=())


def cast_to_store_types(df: DataFrame) -> DataFrame:
    """Replace NaN with null and cast floating-point code columns to smallint.

    Codes are rounded half away from zero and become null on overflow.
    """
    return _convert_columns(df, CODE_VARIABLES)


def _convert_columns(df: DataFrame, codes: Collection[str]) -> DataFrame:
    def build_select_expr(name: str, dtype: str) -> str:
        if dtype not in ("float", "double"):
            return name
        if name in codes:
            return f"try_cast(round({name}) AS smallint) AS {name}"
        return f"nanvl({name}, NULL) AS {name}"

    return df.selectExpr(*[build_select_expr(name, dtype) for name, dtype in df.dtypes])

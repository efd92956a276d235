"""Base views over a fact store, shared by the reports.

A store has at most one row per cell, hour and data type, however often a cell was fetched. The
row count per cell is therefore bounded by the date range, which keeps windows and joins by cell
safe from skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmesh.config import FORECAST, HISTORICAL
from hourmesh.functions.values import finite_or_null


def filter_historical(store_df: DataFrame) -> DataFrame:
    return store_df.filter(F.col("data_type") == HISTORICAL)


def forecasts(store_df: DataFrame) -> DataFrame:
    return store_df.filter(F.col("data_type") == FORECAST)


def observed(store_df: DataFrame, variable: str, alias: str | None = None) -> DataFrame:
    """(cell_id, valid_time, value) for the hours of history in which a variable is finite."""
    alias = alias or variable
    df = filter_historical(store_df).select(
        "cell_id", "valid_time", finite_or_null(variable).alias(alias)
    )
    return df.filter(F.isnotnull(alias))


def align_forecasts_with_observations(
    store_df: DataFrame, forecast_variables: Sequence[str], observed_variable: str
) -> DataFrame:
    """Return forecast and `observed` values per cell and hour, null if missing or non-finite."""

    def pivot_value(data_type: str, variable: str) -> Column:
        return F.max(F.when(F.col("data_type") == data_type, finite_or_null(variable)))

    return store_df.groupBy("cell_id", "valid_time").agg(
        *[
            pivot_value(FORECAST, variable).alias(variable)
            for variable in forecast_variables
        ],
        pivot_value(HISTORICAL, observed_variable).alias("observed"),
    )

"""Forecast verification against subsequent observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.analytics.views import (
    align_forecasts_with_observations,
    forecasts,
    filter_historical,
)
from hourmesh.functions.local_time import local_day
from hourmesh.functions.values import finite_or_null

_CELL_HOUR_KEY = ["cell_id", "valid_time"]


def compute_skill_by_lead(loads_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute bias, MAE and RMSE per variable and lead day, including superseded forecasts.

    Each cell and hour counts once per lead day, so frequently refreshed cells are not overweighted.
    """
    lead_days = F.datediff(local_day("valid_time"), local_day("inserted_at"))
    forecast_df = (
        forecasts(loads_df)
        .filter(lead_days >= 0)
        .groupBy(*_CELL_HOUR_KEY, lead_days.alias("lead_days"))
        .agg(
            *[
                F.max_by(finite_or_null(name), "load_id").alias(name)
                for name in variables
            ]
        )
    )
    observed_df = (
        filter_historical(loads_df)
        .groupBy(*_CELL_HOUR_KEY)
        .agg(
            *[
                F.max_by(finite_or_null(name), "load_id").alias(f"true_{name}")
                for name in variables
            ]
        )
    )
    return (
        forecast_df.join(observed_df, _CELL_HOUR_KEY)
        .selectExpr(
            "lead_days", *[f"{name} - true_{name} AS {name}" for name in variables]
        )
        .unpivot("lead_days", None, "variable_name", "error")
        .dropna(subset="error")
        .groupBy("variable_name", "lead_days")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mae"),
            F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        )
    )


def score_rain_forecasts(
    weather_df: DataFrame, grid_df: DataFrame, thresholds_mm: Sequence[float]
) -> DataFrame:
    """Compute the contingency table and scores of stored rain forecasts per state and threshold."""
    rain_predicted = F.col("precipitation") > F.col("threshold_mm")
    rain_observed = F.col("observed") > F.col("threshold_mm")
    outcomes = {
        "hits": rain_predicted & rain_observed,
        "misses": ~rain_predicted & rain_observed,
        "false_alarms": rain_predicted & ~rain_observed,
        "both_dry": ~rain_predicted & ~rain_observed,
    }
    return (
        align_forecasts_with_observations(
            weather_df, ["precipitation"], "precipitation"
        )
        .dropna()
        .withColumn(
            "threshold_mm", F.explode(F.lit([float(mm) for mm in thresholds_mm]))
        )
        .groupBy("cell_id", "threshold_mm")
        .agg(
            *[F.count_if(condition).alias(name) for name, condition in outcomes.items()]
        )
        .join(grid_df, "cell_id")
        .groupBy("state", "threshold_mm")
        .agg(*[F.sum(name).alias(name) for name in outcomes])
        .selectExpr(
            "*",
            "try_divide(hits, hits + misses) AS detection_rate",
            "try_divide(false_alarms, hits + false_alarms) AS false_alarm_ratio",
        )
    )

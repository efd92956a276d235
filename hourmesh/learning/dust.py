"""Day-ahead PM2.5 prediction from each cell's air quality and weather history."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmesh.analytics.views import filter_historical
from hourmesh.functions.local_time import HOUR_US, local_hour, add_hours
from hourmesh.functions.values import finite_or_null
from hourmesh.learning.models import clip_feature, fit_and_reload
from hourmesh.schemas import FACT_KEY
from hourmesh.session import materialize

LEAD_HOURS = 24

# PM2.5 changes multiplicatively, so the model works in log space. Deltas beyond this limit are
# outliers and are clipped to avoid skewing the fit.
_MAX_LOG_DELTA = 1.5


def predict_next_day(
    air_df: DataFrame, weather_df: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Predict `pm2_5` from `cutoff` onward, for hours observed both then and a day earlier.

    The model is trained on the 24-hour log change before the cutoff and saved to `model_path`.
    Features are computed 24 hours before the target time, using trailing windows.
    """
    features = _build_features()
    examples_df = materialize(_build_examples(air_df, weather_df, features))
    label = _clipped_log_delta(_log_concentration("observed_value"))
    training_df = examples_df.filter(F.col("valid_time") < cutoff).withColumn(
        "label", label
    )
    inference_df = examples_df.filter(F.col("valid_time") >= cutoff)
    if training_df.agg(F.min("label") < F.max("label")).first()[0]:
        # No intercept: any trend in the training period is weather-driven and will not persist.
        regression = LinearRegression(regParam=0.1, fitIntercept=False, solver="normal")
        scored_df = fit_and_reload(
            regression, features, training_df, model_path
        ).transform(inference_df)
    else:
        scored_df = inference_df.withColumn("prediction", F.lit(0.0))
    return scored_df.selectExpr(
        "cell_id",
        "valid_time",
        "observed_value",
        "previous_value",
        "previous_value + (greatest(previous_value, 0) + 1) * expm1(prediction) AS predicted_value",
    )


def _log_concentration(column_name: str) -> Column:
    return F.log1p(F.greatest(column_name, F.lit(0.0)))


def _clipped_log_delta(log_value: Column) -> Column:
    return clip_feature(
        log_value - _log_concentration("previous_value"),
        -_MAX_LOG_DELTA,
        _MAX_LOG_DELTA,
        0,
    )


def _build_features() -> dict[str, Column]:
    """Build features: log deltas from current PM2.5 to the cell's trailing means, plus rainfall."""
    cell_window = Window.partitionBy("cell_id").orderBy("instant")
    baseline_windows = {
        "to_last_hours": cell_window.rangeBetween(-2 * HOUR_US, 0),
        "to_last_day": cell_window.rangeBetween(-23 * HOUR_US, 0),
        "to_same_hour": Window.partitionBy("cell_id", "local_hour").orderBy("instant"),
    }
    mean_log_value = F.avg(_log_concentration("previous_value"))
    deltas = {
        name: _clipped_log_delta(mean_log_value.over(window))
        for name, window in baseline_windows.items()
    }
    return deltas | {"washed_out": F.log1p(clip_feature("rain", 0, 50, 0))}


def _build_examples(
    air_df: DataFrame, weather_df: DataFrame, features: dict[str, Column]
) -> DataFrame:
    pm25_df = filter_historical(air_df).select(
        *FACT_KEY, finite_or_null("pm2_5").alias("previous_value")
    )
    rain_df = filter_historical(weather_df).select(
        *FACT_KEY, finite_or_null("precipitation").alias("rain")
    )
    lead_us = LEAD_HOURS * HOUR_US
    lead_window = (
        Window.partitionBy("cell_id").orderBy("instant").rangeBetween(lead_us, lead_us)
    )
    return (
        pm25_df.filter("previous_value IS NOT NULL")
        .join(rain_df, list(FACT_KEY), "left")
        .select("*", F.unix_micros("valid_time").alias("instant"), local_hour())
        .withColumns(
            {"observed_value": F.max("previous_value").over(lead_window), **features}
        )
        .filter("observed_value IS NOT NULL")
        .withColumn("valid_time", add_hours("valid_time", LEAD_HOURS))
        .select("cell_id", "valid_time", "observed_value", "previous_value", *features)
    )

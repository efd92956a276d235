"""Calibrate the provider's forecasts using historical forecast errors.

Both models train on hours before the cutoff `cut` and score hours at or after it. Features come
only from forecasts, so observations after the cutoff are reported alongside the predictions but
never leak into them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmesh.analytics.views import align_forecasts_with_observations
from hourmesh.functions.local_time import HOUR_US
from hourmesh.learning.models import clip_feature, time_of_day_features, fit_and_reload
from hourmesh.session import materialize

# Errors above this many degrees reflect bad measurements rather than forecast error.
_MAX_TRAINING_ERROR = 6


def _forecast_hours(
    weather: DataFrame, variable: str, covariates: Sequence[str]
) -> DataFrame:
    aligned_df = align_forecasts_with_observations(
        weather, [variable, *covariates], variable
    )
    return aligned_df.filter(F.isnotnull(variable))


def correct_temperature(
    weather: DataFrame, cut: datetime, model_path: str
) -> DataFrame:
    """Return bias-corrected temperature forecasts for hours at or after `cut`.

    The forecast error is regressed on time of day, forecast temperature and forecast cloud cover.
    """
    clear_sky_fraction = 1 - clip_feature("cloud_cover", 0, 100, 50) / 100
    features = {
        **time_of_day_features(2),
        **{
            f"clear_{name}": clear_sky_fraction * harmonic
            for name, harmonic in time_of_day_features(1).items()
        },
        "clear": clear_sky_fraction,
        "warmth": clip_feature("temperature_2m", 15, 45, 30),
    }
    hourly_df = _forecast_hours(weather, "temperature_2m", ["cloud_cover"])
    hourly_df = materialize(hourly_df.withColumns(features))
    error = F.col("observed") - F.col("temperature_2m")
    training_df = hourly_df.filter(
        (F.col("valid_time") < cut) & error.isNotNull()
    ).withColumn(
        "label", clip_feature(error, -_MAX_TRAINING_ERROR, _MAX_TRAINING_ERROR, 0)
    )
    inference_df = hourly_df.filter(F.col("valid_time") >= cut)
    if training_df.isEmpty():
        scored_df = inference_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(regParam=0.05, solver="normal")
        scored_df = fit_and_reload(
            regression, features, training_df, model_path
        ).transform(inference_df)
    return scored_df.selectExpr(
        "cell_id",
        "valid_time",
        "temperature_2m AS forecast_value",
        "observed AS observed_value",
        "temperature_2m + prediction AS corrected_value",
    )


def rain_probability(weather: DataFrame, cut: datetime, model_path: str) -> DataFrame:
    """Predict the probability of rain for each forecast hour at or after `cut`.

    Forecast rain is often slightly early or late, so the features include neighbouring hours.
    """
    cell_window = Window.partitionBy("cell_id").orderBy(F.unix_micros("valid_time"))
    rain_indicator = (F.col("precipitation") > 0).cast("double")
    features = {
        "wet": rain_indicator,
        "amount": F.log1p(clip_feature("precipitation", 0, 50, 0)),
        "wet_nearby": F.avg(rain_indicator).over(
            cell_window.rangeBetween(-2 * HOUR_US, 2 * HOUR_US)
        ),
        "cloud": clip_feature("cloud_cover", 0, 100, 50),
        "humidity": clip_feature("relative_humidity_2m", 0, 100, 60),
    }
    hourly_df = _forecast_hours(
        weather, "precipitation", ["cloud_cover", "relative_humidity_2m"]
    )
    label = (F.col("observed") > 0).cast("double")
    hourly_df = materialize(hourly_df.withColumns({**features, "label": label}))
    training_df = hourly_df.filter((F.col("valid_time") < cut) & F.isnotnull("label"))
    inference_df = hourly_df.filter(F.col("valid_time") >= cut)
    n_examples, n_positive = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < n_positive < n_examples:
        classifier = LogisticRegression(regParam=0.005, maxIter=25, tol=1e-4)
        scored_df = fit_and_reload(
            classifier, features, training_df, model_path
        ).transform(inference_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # Calibration needs both classes in the training data, so fall back to the raw forecast.
        scored_df = inference_df
        probability = F.col("wet")
    return scored_df.select(
        "cell_id",
        "valid_time",
        (F.col("precipitation") > 0).alias("forecast_wet"),
        (F.col("observed") > 0).alias("observed_wet"),
        probability.alias("probability"),
    )

"""Shared training and feature helpers for the supervised models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmesh.functions.local_time import local_hour
from hourmesh.functions.values import as_column


def fit_and_reload(
    estimator: Estimator, feature_cols: Sequence[str], train_df: DataFrame, path: str
) -> PipelineModel:
    """Fit a model, save it to a new `path` and return the reloaded model.

    Scoring with the reloaded model verifies that the saved artifact can serve predictions.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    Pipeline(stages=[assembler, estimator]).fit(train_df).save(path)
    return PipelineModel.load(path)


def time_of_day_features(harmonics: int) -> dict[str, Column]:
    """Encode the local hour as cyclical features, with a sine and a cosine per harmonic."""
    angle = local_hour() * (2 * math.pi / 24)
    trig_funcs = {"sin": F.sin, "cos": F.cos}
    return {
        f"{name}_{n}": func(angle * n)
        for n in range(1, harmonics + 1)
        for name, func in trig_funcs.items()
    }


def clip_feature(
    value: Column | str, low: float, high: float, fill_value: float
) -> Column:
    """Fill nulls and clip a feature to `[low, high]` so that outliers cannot dominate the fit."""
    filled = F.coalesce(as_column(value), F.lit(float(fill_value)))
    return F.least(F.greatest(filled, F.lit(float(low))), F.lit(float(high)))

"""Tests that evaluate models on held-out hours and check for target leakage."""

import math
import random
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from hourmesh.analytics.views import filter_historical
from hourmesh.config import AIR_QUALITY, WEATHER
from hourmesh.duckdb_parts import AIR_HISTORY, WEATHER_HISTORY, WEATHER_STORE, finite
from hourmesh.functions.values import is_finite
from hourmesh.learning import calibration, dust, queries, zones
from hourmesh.learning.forecaster import VARIABLES, GridForecaster
from hourmesh.learning.ridge import Moments, fit_with_backtest
from hourmesh.sources.tables import Tables
from hourmesh.storage.table import Table
from tests.builders import (
    DAY,
    INF,
    NAN,
    at,
    cell,
    make_grid_master,
    fact,
    loads,
    values,
)
from tests.compare import assert_matches_sql

AFTER_CUTOFF_FILTER = "valid_time >= TIMESTAMPTZ '2024-06-06 00:00:00+05:30'"


def mean_squared_error(predicted, observed) -> float:
    return float(
        np.mean((np.asarray(predicted, float) - np.asarray(observed, float)) ** 2)
    )


def forecast_hours_sql(variable: str) -> str:
    return f"""(
        SELECT cell_id, valid_time, {finite(f"f.{variable}")} AS told,
               {finite(f"h.{variable}")} AS seen
        FROM {WEATHER_STORE} f LEFT JOIN {WEATHER_HISTORY} h USING (cell_id, valid_time)
        WHERE f.data_type = 'forecast' AND told IS NOT NULL AND {AFTER_CUTOFF_FILTER})"""


def test_temperature_correction_reduces_error(spark, data_dir, tmp_path):
    result_df = queries.learn_temperature_correction(
        spark, data_dir, str(tmp_path / "model")
    )
    aliases = "told AS forecast_value, seen AS observed_value"
    expected_sql = (
        f"SELECT * RENAME ({aliases}) FROM {forecast_hours_sql('temperature_2m')}"
    )
    assert_matches_sql(result_df, expected_sql, data_dir, ["corrected_value"])
    eval_pdf = result_df.dropna().toArrow().to_pandas()
    baseline_mse = mean_squared_error(eval_pdf.forecast_value, eval_pdf.observed_value)
    assert (
        mean_squared_error(eval_pdf.corrected_value, eval_pdf.observed_value)
        < 0.9**2 * baseline_mse
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_rain_probability_beats_forecast_and_constant_baselines(spark, data_dir):
    result_df = queries.learn_rain_probability(spark, data_dir)
    flags = "told > 0 AS forecast_wet, seen > 0 AS observed_wet"
    expected_sql = f"SELECT cell_id, valid_time, {flags} FROM {forecast_hours_sql('precipitation')}"
    assert_matches_sql(result_df, expected_sql, data_dir, ["probability"])
    assert result_df.toArrow().to_pandas().probability.between(0, 1).all()
    eval_pdf = result_df.dropna().toArrow().to_pandas()
    brier_score = mean_squared_error(eval_pdf.probability, eval_pdf.observed_wet)
    assert brier_score < mean_squared_error(
        eval_pdf.forecast_wet, eval_pdf.observed_wet
    )
    assert brier_score < 0.8 * mean_squared_error(
        eval_pdf.observed_wet.mean(), eval_pdf.observed_wet
    )


def test_pm25_model_beats_persistence_baseline(spark, data_dir):
    result_df = queries.learn_pm_next_day(spark, data_dir)
    expected_sql = f"""
        SELECT a.cell_id, a.valid_time, {finite("a.pm2_5")} AS observed_value,
               {finite("b.pm2_5")} AS previous_value
        FROM {AIR_HISTORY} a JOIN {AIR_HISTORY} b
          ON a.cell_id = b.cell_id AND a.valid_time = b.valid_time + to_hours(24)
        WHERE observed_value + previous_value IS NOT NULL AND a.{AFTER_CUTOFF_FILTER}"""
    assert_matches_sql(result_df, expected_sql, data_dir, ["predicted_value"])
    eval_pdf = result_df.toArrow().to_pandas()
    baseline_mse = mean_squared_error(eval_pdf.previous_value, eval_pdf.observed_value)
    assert (
        mean_squared_error(eval_pdf.predicted_value, eval_pdf.observed_value)
        < baseline_mse
    )


@pytest.mark.parametrize(
    "learn", [calibration.correct_temperature, calibration.rain_probability]
)
def test_observations_after_cutoff_do_not_affect_predictions(spark, tmp_path, learn):
    def fit_predict(held_out_value: float) -> list[float]:
        rows = []
        for hour in range(96):
            forecast = {
                "temperature_2m": 20.0 + hour % 7,
                "precipitation": float(hour % 3),
            }
            forecast["cloud_cover"] = [NAN, 1e9, None][hour % 3]
            rows.append(fact(1, hour, kind="forecast", **forecast))
            observed = held_out_value if hour >= 72 else float(hour % 2)
            rows.append(
                fact(1, hour, temperature_2m=20 + observed, precipitation=observed)
            )
        scored_df = learn(
            loads(spark, rows), at(72), str(tmp_path / str(held_out_value))
        )
        return [row[-1] for row in values(scored_df)]

    dry_predictions = fit_predict(0.0)
    wet_predictions = fit_predict(9.0)
    assert len(dry_predictions) == 24
    assert np.isfinite(dry_predictions).all()
    assert dry_predictions == pytest.approx(wet_predictions)


def test_pm25_model_uses_only_features_lagged_by_a_day(spark, tmp_path):
    def fit_predict(held_out_value: float) -> list[float]:
        def make_series(name):
            return [
                fact(1, h, **{name: held_out_value if h >= 96 else 30.0 + h % 11})
                for h in range(120)
            ]

        air_df = loads(spark, make_series("pm2_5"), AIR_QUALITY)
        weather_df = loads(spark, make_series("precipitation")[50:])
        scored_df = dust.predict_next_day(
            air_df, weather_df, at(96), str(tmp_path / str(held_out_value))
        )
        return [row[-1] for row in values(scored_df)]

    low_pm_predictions = fit_predict(1.0)
    assert len(low_pm_predictions) == 24
    assert low_pm_predictions == pytest.approx(fit_predict(500.0))


def test_models_pass_input_through_without_training_data(spark, tmp_path):
    weather_df = loads(
        spark, [fact(1, 30, kind="forecast", temperature_2m=21.5, precipitation=1.0)]
    )
    air_df = loads(
        spark, [fact(1, 6, pm2_5=40.0), fact(1, 30, pm2_5=50.0)], AIR_QUALITY
    )
    train_args = at(24), str(tmp_path / "model")
    corrected_df = calibration.correct_temperature(weather_df, *train_args)
    assert values(corrected_df) == [(1, at(30), 21.5, None, 21.5)]
    assert values(calibration.rain_probability(weather_df, *train_args)) == [
        (1, at(30), True, None, 1.0)
    ]
    assert values(dust.predict_next_day(air_df, weather_df, *train_args)) == [
        (1, at(30), 50, 40, 40)
    ]


@pytest.mark.parametrize("n_hours", [1, 2])
def test_predictions_are_finite_with_minimal_training_data(spark, tmp_path, n_hours):
    rows = [
        fact(
            1,
            hour,
            kind=kind,
            temperature_2m=value,
            precipitation=value,
            pm2_5=value + hour,
        )
        for hour in (*range(n_hours), *range(24, 24 + n_hours), 48)
        for kind, value in (("forecast", 1.0), ("historical", float(hour % 2)))
    ]
    weather_df = loads(spark, rows)
    air_df = loads(spark, rows, AIR_QUALITY)
    for scored_df in (
        calibration.correct_temperature(
            weather_df, at(24), str(tmp_path / "temperature")
        ),
        calibration.rain_probability(weather_df, at(24), str(tmp_path / "rain")),
        dust.predict_next_day(air_df, weather_df, at(48), str(tmp_path / "dust")),
    ):
        assert np.isfinite(values(scored_df)[-1][-1])


def test_zone_clusters_are_compact_and_centroids_are_saved(spark, data_dir, tmp_path):
    cells_pdf = (
        queries.climate_zones(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("zone_id")
    )
    features = cells_pdf[list(zones.CLIMATE_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby("zone_id").mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == cells_pdf.index).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.5 * (scaled.to_numpy() ** 2).sum()
    saved_pdf = (
        Table(spark, str(tmp_path), zones.CENTROIDS_SCHEMA)
        .read()
        .orderBy("zone_id")
        .toPandas()
    )
    np.testing.assert_allclose(
        saved_pdf[list(zones.CLIMATE_FEATURES)], features.groupby("zone_id").mean()
    )


@pytest.mark.parametrize(
    ("temperatures", "n_zones"), [([], 0), ([0.1] * 3, 1), ([1, 1, 9], 2)]
)
def test_zone_count_is_limited_by_distinct_feature_vectors(
    spark, temperatures, n_zones
):
    constants = {
        "relative_humidity_2m": 0.1,
        "precipitation": 0.0,
        "wind_speed_10m": 3.0,
    }
    rows = [
        fact(n, temperature_2m=float(t), **constants)
        for n, t in enumerate([INF, *temperatures])
    ]
    zone_ids = values(zones.assign_zones(loads(spark, rows), 6), "zone_id")
    assert (len(zone_ids), len(set(zone_ids))) == (len(temperatures), n_zones)


def test_ridge_from_moments_recovers_weights_and_reports_held_out_rmse():
    rng = np.random.default_rng(9)
    predictors = np.c_[rng.normal(size=(900, 2)), np.zeros(900)]
    samples = np.c_[
        predictors, predictors @ [2, -1, 5] + rng.normal(scale=0.1, size=900)
    ]
    folds = samples[:600], samples[600:]
    moments = [
        Moments.from_triangle(len(fold), (fold.T @ fold)[np.triu_indices(4)])
        for fold in folds
    ]
    fit = fit_with_backtest(moments)
    predictions = np.r_[
        predictors[:600] @ moments[1].weights(), predictors[600:] @ moments[0].weights()
    ]
    assert fit.weights == pytest.approx([2, -1, 0], abs=0.15) and fit.trust == 1
    assert fit.backtest_rmse == pytest.approx(
        math.sqrt(mean_squared_error(predictions, samples[:, -1]))
    )


def test_trust_is_zero_when_backtest_underperforms_baseline():
    moments = [
        Moments.from_triangle(10, [10, slope * 10, 10]) for slope in (1, -0.8, 0.9, -1)
    ]
    fit = fit_with_backtest(moments)
    assert fit.backtest_rmse > fit.baseline_rmse and fit.trust == 0
    assert fit_with_backtest(moments[:1]).trust is None


def test_grid_forecast_covers_mesh_and_beats_persistence_baseline(
    spark, data_dir, tmp_path
):
    tables = Tables(spark, data_dir)
    issue_day = date(2024, 6, 5)
    stores = [
        filter_historical(tables.store(source)) for source in (WEATHER, AIR_QUALITY)
    ]
    forecaster = GridForecaster(
        str(tmp_path), *stores, tables.grid_master(), issue_day=issue_day
    )
    baseline_pdf = forecaster.serve(3).toArrow().to_pandas()
    forecaster.train()
    forecast_pdf = forecaster.serve(3).toArrow().to_pandas()

    assert len(forecast_pdf) == tables.grid_master().count() * 72
    assert set(forecast_pdf.issue_day) == {issue_day}
    assert np.isfinite(forecast_pdf[list(VARIABLES)]).all(axis=None)

    def compute_mse(
        predicted_pdf: pd.DataFrame, observed_pdf: pd.DataFrame, variable: str
    ) -> float:
        joined_pdf = predicted_pdf.merge(observed_pdf, on=["cell_id", "valid_time"])
        return mean_squared_error(joined_pdf[variable], joined_pdf.seen)

    ratios = []
    for store_df, variable in product(stores, VARIABLES):
        if variable in store_df.columns:
            observed_df = store_df.where(is_finite(variable)).withColumnRenamed(
                variable, "seen"
            )
            observed_pdf = (
                observed_df.select("cell_id", "valid_time", "seen")
                .toArrow()
                .to_pandas()
            )
            ratios.append(
                compute_mse(forecast_pdf, observed_pdf, variable)
                / compute_mse(baseline_pdf, observed_pdf, variable)
            )
    assert np.mean(ratios) < 0.95 and max(ratios) < 1.05, dict(zip(VARIABLES, ratios))


@pytest.mark.parametrize("revision", [31.0, NAN])
def test_incremental_refresh_matches_full_retrain(spark, tmp_path, revision):
    rng = random.Random(8)

    def make_rows(start_day: int, end_day: int) -> list[dict]:
        return [
            fact(
                cell_id, hour, temperature_2m=25 + 5 * math.sin(hour) + rng.gauss(0, 1)
            )
            for cell_id in (1, 2)
            for hour in range(start_day * 24, end_day * 24, 12)
        ]

    def make_forecaster(
        name: str, rows: list[dict], revised_from=None
    ) -> GridForecaster:
        cells_df = make_grid_master(
            spark, 1, 2, cell(3), cell(4, row=900), cell(5, row=500)
        )
        stores = loads(spark, rows), loads(spark, [], AIR_QUALITY)
        return GridForecaster(str(tmp_path / name), *stores, cells_df, revised_from)

    unchanged_rows = make_rows(0, 20) + [
        fact(5, hour, temperature_2m=3.0) for hour in (1, 2)
    ]
    make_forecaster(
        "refreshed",
        [*unchanged_rows, *make_rows(20, 22), fact(5, 481, temperature_2m=30.0)],
    ).train()
    revised_rows = [
        *unchanged_rows,
        *make_rows(20, 23),
        fact(5, 481, temperature_2m=revision),
    ]
    retrained = make_forecaster("fresh", revised_rows)
    weights = []
    forecasts = []
    for forecaster in (
        make_forecaster("refreshed", revised_rows, DAY + timedelta(20)),
        retrained,
    ):
        forecaster.train()
        weights.append(
            [row[1] for row in values(forecaster.model.read(), "lead_days", "weights")]
        )
        columns = "cell_id", "valid_time", "age_days", "temperature_2m"
        forecasts.append(values(forecaster.serve(2), *columns))
    assert forecasts[0] == forecasts[1]
    assert len(weights[0]) == 7
    np.testing.assert_allclose(*weights)

    midnight_df = retrained.serve(1).where(F.col("valid_time") == at(23 * 24))
    cell_1, cell_2, near_cell, far_cell, _ = values(
        midnight_df, "cell_id", "temperature_2m", "n_borrowed"
    )
    assert (
        near_cell[1:]
        == far_cell[1:]
        == (pytest.approx((cell_1[1] + cell_2[1]) / 2), cell_1[2] + 1)
    )


def test_stale_cells_and_lagging_air_quality_keep_their_baseline_at_any_horizon(
    spark, tmp_path
):
    baselines = {1: 5.0, 2: 40.0}
    rows = [
        fact(n, h, temperature_2m=x, pm2_5=x)
        for n, x in baselines.items()
        for h in range(72)
    ]
    weather_df = loads(spark, [*rows, fact(2, 14 * 24, temperature_2m=40.0)])
    inputs = (
        str(tmp_path),
        weather_df,
        loads(spark, rows, AIR_QUALITY),
        make_grid_master(spark, 1, 2),
    )
    with pytest.raises(ValueError, match="trained from 1 to 7"):
        GridForecaster(*inputs).serve(16)
    forecaster = GridForecaster(*inputs, max_lead_days=16)
    forecaster.train()
    counts_df = (
        forecaster.serve(16)
        .groupBy("cell_id", "temperature_2m", "pm2_5", "age_days")
        .count()
    )
    assert values(counts_df) == [(1, 5, 5, 12, 16 * 24), (2, 40, 40, 12, 16 * 24)]
    assert forecaster.model.read().agg(F.max("lead_days")).first()[0] == 14

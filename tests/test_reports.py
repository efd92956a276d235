"""Edge case tests for the reports and audits, using inputs small enough to verify by hand."""

import pytest

from hourmesh.analytics import air, areas, series, systems
from hourmesh.config import AIR_QUALITY
from hourmesh.quality import keys
from hourmesh.quality.values import summarise_revisions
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


def hourly(
    variable: str, readings: dict[float, float | None], cell_id: int = 1
) -> list[dict]:
    return [
        fact(cell_id, hour, **{variable: value}) for hour, value in readings.items()
    ]


def test_local_day_starts_at_1830_utc(spark):
    rows = hourly("temperature_2m", {-1: INF, 0: 10.0, 3: 30.0, 9: 30.0, 23: NAN})
    summary_df = series.compute_daily_summary(loads(spark, rows))
    assert at(0).strftime("%H:%M") == "18:30"
    assert values(summary_df, "n_hours", "temperature_max", "hottest_hour") == [
        (1, None, None),
        (4, 30, 3),
    ]


def test_best_available_prefers_history_even_if_null_and_older_than_forecast(spark):
    rows = [fact(), fact(load=2, kind="forecast", rain=1.0)]
    rows += [fact(hour=1, kind="forecast", rain=2.0), fact(hour=2, kind="Forecast")]
    best_df = series.select_best_available(loads(spark, rows), ["rain"])
    assert values(best_df, "valid_time", "data_type", "rain", "has_forecast") == [
        (at(0), "historical", None, True),
        (at(1), "forecast", 2, True),
    ]


def test_interpolates_only_short_gaps(spark):
    rows = hourly("temperature_2m", {0: 0.0, 1: NAN, 4: 8.0, 9: 0.0, 10.5: 3.0})
    filled_df = series.interpolate_gaps(
        loads(spark, rows), "temperature_2m", "value", 4
    )
    expected = [(at(1), 2), (at(2), 4), (at(3), 6), (at(10), 2)]
    assert values(filled_df.filter("filled"), "valid_time", "value") == expected


def test_peak_rainfall_uses_time_range_windows_and_picks_earliest_on_ties(spark):
    rows = hourly(
        "precipitation", {0: 1.0, 1: 0.0, 2: 2.0, 3: 1.0, 4: -5.0, 9: 3.0, 10: 0.0}
    )
    rows += hourly("precipitation", {5: 0.0, 6: 0.0}, cell_id=2)
    assert values(series.find_peak_rainfall(loads(spark, rows), [3, 24])) == [
        (1, 3, 3, at(2), 3),
        (1, 24, 7, at(9), 5),
        (2, 3, 0, at(5), 1),
        (2, 24, 0, at(5), 1),
    ]


def test_pollution_episode_ends_at_gap_missing_value_or_reading_within_threshold(spark):
    readings = dict.fromkeys([0, 1, 2, 4, 5, 7, 8, 9, 10, 23, 24, 25], 160.0)
    readings |= {1: 170.0, 2: 170.0, 6: INF, 8.5: 150.0}
    episodes_df = air.find_pollution_episodes(
        loads(spark, hourly("us_aqi", readings), AIR_QUALITY), 3
    )
    assert values(episodes_df, "start_time", "n_hours", "peak_time") == [
        (at(0), 3, at(1)),
        (at(23), 3, at(23)),
    ]


def test_national_aqi_requires_sixteen_hours_and_three_pollutants_including_pm(spark):
    gases = {"nitrogen_dioxide": 40.0, "sulphur_dioxide": 40.0}
    rows = [fact(1, h, pm2_5=30.0, **gases) for h in range(16)]
    rows += [
        fact(2, h, pm10=1.0, ozone=1288.0 if h < 8 else 0.0, **gases) for h in range(16)
    ]
    rows += [fact(3, h, pm2_5=h - 1.0, ozone=1.0, **gases) for h in range(16)]
    assert values(air.compute_national_aqi(loads(spark, rows, AIR_QUALITY))) == [
        (1, DAY, 3, 50, "pm2_5"),
        (2, DAY, 4, 500, "ozone"),
        (3, DAY, 3, None, None),
    ]


def test_wind_sector_includes_anticlockwise_boundary(spark):
    winds = [
        (1, 337.5),
        (1, 360),
        (1, 22.49),
        (1, 22.5),
        (0.99, 90),
        (1, 361),
        (-1, 0),
        (INF, 0),
    ]
    rows = [
        fact(hour=n, wind_speed_10m=float(speed), wind_direction_10m=float(direction))
        for n, (speed, direction) in enumerate(winds)
    ]
    wind_rose_df = areas.hours_by_wind_sector(
        loads(spark, rows), make_grid_master(spark, 1)
    )
    assert values(wind_rose_df, "sector", "share") == [
        ("N", 0.6),
        ("NE", 0.2),
        ("calm", 0.2),
    ]


def test_correlation_is_null_for_constant_variable(spark):
    weather_df = loads(
        spark, [fact(hour=n, rain=0.1, snowfall=-2.0 * n) for n in range(30)]
    )
    air_df = loads(
        spark, [fact(hour=n, pm10=float(n) or NAN) for n in range(30)], AIR_QUALITY
    )
    grid_df = make_grid_master(spark, 1)
    corr_df = areas.compute_correlations(
        weather_df, air_df, grid_df, ["rain", "snowfall"], ["pm10"]
    )
    assert values(corr_df, "weather_variable", "n_pairs", "correlation") == [
        ("rain", 29, None),
        ("snowfall", 29, pytest.approx(-1)),
    ]


def test_rain_systems_do_not_link_neighbouring_cells_across_hours(spark):
    rows = hourly("precipitation", {0: 1.0, 1: 2.0, 5: 0.5})
    rows += hourly("precipitation", {1: 4.0, 2: 0.4, 6: 8.0}, cell_id=2)
    tracks_df = systems.track_rain_systems(
        loads(spark, rows), make_grid_master(spark, 1, cell(2, 1, 1)), 0.5
    )
    assert values(tracks_df) == [
        (at(0), 1, at(1), 2, 3, 7, 4),
        (at(5), 1, at(5), 1, 1, 0.5, 0.5),
        (at(6), 2, at(6), 1, 1, 8, 8),
    ]


def test_version_count_treats_nan_as_null_and_distinguishes_null_positions(spark):
    versions = [(None, 0.0), (NAN, -0.0), (0.0, None), (0.0, 0.0)]
    rows = [fact(load=n, rain=a, snowfall=b) for n, (a, b) in enumerate(versions)]
    duplicates_df = keys.find_duplicate_keys(
        loads(spark, [*rows, rows[0], fact(2)]), ["rain", "snowfall"]
    )
    assert values(duplicates_df, "cell_id", "n_rows", "n_loads", "n_versions") == [
        (1, 5, 4, 3)
    ]


def test_history_gaps_include_range_boundaries_and_cells_without_rows(spark):
    rows = [fact(1, hour) for hour in (-1, 1, 1, 2.5, 4, 23, 24)]
    rows += [fact(1, 3, kind="forecast"), fact(404, 5)]
    assert values(
        keys.find_history_gaps(
            loads(spark, rows), make_grid_master(spark, 1, 2), DAY, DAY
        )
    ) == [
        (1, at(0), at(0), 1),
        (1, at(2), at(3), 2),
        (1, at(5), at(22), 18),
        (2, at(0), at(23), 24),
    ]


def test_revisions_compare_consecutive_loads(spark, many_partitions):
    readings = [1.0, 1.0, NAN, 2.0, 5.0, INF, None] * 10
    rows = [fact(load_id=n * 10**15, rain=value) for n, value in enumerate(readings)]
    rows += [fact(2, rain=9.0), fact(1, 1, rain=9.0), *rows]
    assert values(summarise_revisions(loads(spark, rows), "rain")) == [
        (DAY, 69, 10, 19, 20, 3, 3)
    ]


def test_row_counts_include_total_for_empty_store(spark):
    assert values(keys.compute_row_counts(loads(spark, []))) == [
        (None, 0, 0, None, None)
    ]

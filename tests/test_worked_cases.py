"""Query tests on tables small enough to verify by hand. All data is synthetic."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pytest import approx

from hourmesh import schemas
from hourmesh.analytics import queries as analytics
from hourmesh.config import SOURCES, TIME_ZONE_SETTING, WEATHER
from hourmesh.plans import queries as plans
from hourmesh.quality import queries as quality
from hourmesh.storage.table import Table
from tests.builders import (
    DAY,
    INF,
    NAN,
    at,
    cell,
    fact,
    loads,
    save,
    values,
)

SCHEMAS = {
    **{s.loads_table: schemas.load_schema(s.variables) for s in SOURCES},
    **{s.archive_table: schemas.load_schema(s.variables)[1:] for s in SOURCES},
    "grid_master": schemas.GRID_MASTER_SCHEMA,
    "etl_run_log": schemas.RUN_LOG_SCHEMA,
    "job_orders": schemas.JOB_ORDERS_SCHEMA,
    "output_files": schemas.OUTPUT_FILES_SCHEMA,
    "fetch_requests": schemas.FETCH_REQUESTS_SCHEMA,
    "admin_areas": schemas.ADMIN_AREAS_SCHEMA,
    "postal_lines": schemas.POSTAL_LINES_SCHEMA,
}


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables (empty by default) and returns query arguments."""

    def write_tables(**rows_by_table):
        for name, schema in SCHEMAS.items():
            save(tmp_path / f"{name}.parquet", schema, rows_by_table.pop(name, []))
        assert not rows_by_table
        return spark, str(tmp_path)

    return write_tables


def ahead(*place, **given) -> dict:
    return fact(*place, kind="forecast", **given)


def test_rollup_weights_cells_equally_and_separates_null_labels_from_subtotals(given):
    cells = [cell(n, district="Dale") for n in (1, 2)] + [
        cell(3, state=None, district="Dale")
    ]
    rows = [fact(1, hour, temperature_2m=10.0, precipitation=1.0) for hour in range(3)]
    rows += [
        fact(2, temperature_2m=30.0, precipitation=NAN),
        fact(3, precipitation=5.0),
        fact(404),
    ]
    assert values(
        analytics.area_daily_rollup(*given(weather_loads=rows, grid_master=cells))
    ) == [
        ("country", None, None, DAY, 3, 20, 4, 5),
        ("district", None, "Dale", DAY, 1, None, 5, 5),
        ("district", "Northmark", "Dale", DAY, 2, 20, 3, 3),
        ("state", None, None, DAY, 1, None, 5, 5),
        ("state", "Northmark", None, DAY, 2, 20, 3, 3),
    ]


def test_regridding_rounds_half_up(given):
    cells = [cell(1, 24, -25), cell(2, 25, 0), cell(3, 74, 24)]
    rows = [fact(n, temperature_2m=10.0 * n, precipitation=INF) for n in (1, 2, 3)]
    coarse_df = analytics.regrid_coarse(*given(weather_loads=rows, grid_master=cells))
    assert values(coarse_df.drop("valid_time", "data_type")) == [
        (20, 80, 1, 10, None),
        (20.5, 80, 2, 25, None),
    ]


def test_anomalies_use_inclusive_threshold_and_require_five_values(given):
    series = {1: [13.0, 13.5, 20.0, 22.0, 28.5, 29.0, NAN], 2: [0.0, 0.0, 0.0, 50.0]}
    rows = [
        fact(n, 24 * d, temperature_2m=t)
        for n in series
        for d, t in enumerate(series[n])
    ]
    assert values(analytics.temperature_anomalies(*given(weather_loads=rows))) == [
        (1, at(0), 13, 21, -8, 6),
        (1, at(120), 29, 21, 8, 6),
    ]


def test_forecast_skill_uses_latest_forecast_per_lead_time(given):
    issued = [(1, -30, 99.0), (2, -25, 23.0), (3, -1, 19.0), (4, 30, 0.0)]
    rows = [
        ahead(1, 0, load, inserted_at=at(hour), temperature_2m=t)
        for load, hour, t in issued
    ]
    rows += [ahead(2, inserted_at=at(-48), temperature_2m=16.0)] * 2
    rows += [fact(n, load=9, temperature_2m=20.0) for n in (1, 2)]
    assert values(analytics.forecast_skill_by_lead(*given(weather_loads=rows))) == [
        ("temperature_2m", 1, 1, -1, 1, 1),
        ("temperature_2m", 2, 2, -0.5, 3.5, approx(12.5**0.5)),
    ]


def test_rain_equal_to_threshold_counts_as_dry(given):
    pairs = [(2.5, 3.0), (3.0, 2.5), (0.0, 0.0), (1.0, 0.0), (9.0, NAN)]
    rows = [
        ahead(1, hour, precipitation=forecast)
        for hour, (forecast, _) in enumerate(pairs)
    ]
    rows += [
        fact(1, hour, precipitation=observed)
        for hour, (_, observed) in enumerate(pairs)
    ]
    query_args = given(weather_loads=rows, grid_master=[cell(1, state=None)])
    assert values(analytics.rain_forecast_scores(*query_args)) == [
        (None, 0, 2, 0, 1, 1, 1, approx(1 / 3)),
        (None, 2.5, 0, 1, 1, 2, 0, 1),
        (None, 7.5, 0, 0, 0, 4, None, None),
    ]


def test_top_polluted_districts_breaks_ties_by_name(given):
    cells = [cell(n, district=name) for n, name in enumerate(["b", "B", "a", None])]
    rows = [fact(n, pm2_5=pm2_5) for n, pm2_5 in enumerate([50.0, 50.0, 50.0, 99.0])]
    top_df = analytics.top_polluted_districts(
        *given(air_loads=rows, grid_master=cells), count=2
    )
    assert values(top_df, "place", "district", "mean_pm2_5") == [
        (1, "B", 50),
        (2, "a", 50),
    ]


def test_warnings_require_twenty_hours_and_value_above_exact_percentile(given):
    def make_day(make_row, cell_id, day_offset, hours=20, **readings):
        return [
            make_row(cell_id, 24 * day_offset + hour, **readings)
            for hour in range(hours)
        ]

    archive = [
        row
        for n in range(1, 21)
        for row in make_day(fact, 1, -n, temperature_2m=float(n))
    ]
    weather = make_day(fact, 1, -30, 19, temperature_2m=99.0) + make_day(
        fact, 1, 0, temperature_2m=99.0
    )
    weather += make_day(ahead, 1, 0, temperature_2m=19.0) + make_day(
        ahead, 2, 0, temperature_2m=19.5
    )
    query_args = given(
        weather_archive=archive + archive,
        weather_loads=weather + make_day(ahead, 1, -1, temperature_2m=99.0),
        air_loads=make_day(ahead, 1, 0, pm2_5=8.0),
        grid_master=[cell(1, state=None), cell(2, state=None)],
    )
    assert values(analytics.district_warnings(*query_args, issue_day=DAY)) == [
        (None, None, DAY, "dust", 1, 8, 0, None, None),
        (None, None, DAY, "heat", 2, 19.5, 20, 19, 1),
    ]


def test_local_days_follow_dst_in_configured_time_zone(spark, warehouse, given):
    day_start = datetime(2024, 3, 10, 5, tzinfo=UTC)
    rows = [fact(valid_time=day_start + timedelta(hours=n)) for n in range(24)]
    query_args = given(
        weather_loads=rows, weather_archive=[*rows[:5], rows[0] | {"cell_id": 2}]
    )
    days_df = quality.time_zone_days(*query_args, ["America/New_York"]).drop(
        "time_zone", "source"
    )
    next_day_start, next_day_end = (day_start + timedelta(hours=n) for n in (23, 47))
    assert values(days_df) == [
        (date(2024, 3, 10), day_start, next_day_start, 23, 24, 2, 1),
        (date(2024, 3, 11), next_day_start, next_day_end, 24, 1, 1, 0),
    ]
    warehouse.facts(WEATHER).write(loads(spark, rows))
    spark.conf.set(TIME_ZONE_SETTING, "America/New_York")
    try:
        assert values(analytics.daily_weather(*query_args), "n_hours") == [(1,), (23,)]
        with pytest.raises(ValueError, match="days of Asia/Kolkata"):
            warehouse.facts(WEATHER).write(loads(spark, rows))
    finally:
        spark.conf.unset(TIME_ZONE_SETTING)


def test_profile_and_headline_check_distinguish_missing_value_types(given):
    rows = [
        fact(1, hour, dust=value)
        for hour, value in enumerate([None, NAN, -INF, 1.0, 5.0])
    ]
    rows[0] |= {
        "us_aqi": 70.0,
        "us_aqi_ozone": 60.0,
        "us_aqi_pm10": 60.0,
        "us_aqi_pm2_5": INF,
    }
    query_args = given(air_loads=rows)
    profile_df = quality.variable_profile(*query_args).filter(
        "variable_name IN ('dust', 'pm10')"
    )
    assert values(profile_df.drop("source", "data_type")) == [
        ("dust", 1, 1, 1, 2, 1, 5, 3, 2, False),
        ("pm10", 5, 0, 0, 0, None, None, None, None, True),
    ]
    assert values(quality.aqi_headline_check(*query_args)) == [
        ("historical", "none", 4, 0, 0, 0, None),
        ("historical", "us_aqi_pm10", 1, 1, 1, 0, 10),
    ]


def test_quarter_degree_latitude_offset_is_flagged_as_far(given):
    rows = [
        fact(),
        fact(1, 1),
        fact(1, 2, src_lat=20.25),
        fact(1, 3, src_lon=NAN),
        fact(404),
    ]
    offsets_df = quality.source_snap_offsets(
        *given(air_loads=rows, grid_master=[cell(1)])
    )
    assert values(offsets_df) == [
        ("air_quality", 1, 3, 2, 0, approx(27.7987, abs=1e-4), 1)
    ]


def test_run_log_is_deduplicated_and_reconciled_with_loaded_rows(given):
    def make_entry(run_id, insertion_id, count, status="success", **overrides):
        base = {
            "source": "weather",
            "phase": "historical",
            "started_at": at(1),
            "status": status,
        }
        return (
            base
            | {"run_id": run_id, "insertion_id": insertion_id, "rows_written": count}
            | overrides
        )

    log = [make_entry(1, "run-1", 2), make_entry(2, "run-1", 2)]
    log += [make_entry(3, "run-2", None), make_entry(4, "run-3", 5)]
    log += [make_entry(5, "run-4", 9, "skipped", error="late", finished_at=at(1.5))]
    log += [make_entry(0, None, 0, "failed", error="early")]
    rows = [
        fact(),
        fact(),
        fact(2),
        fact(load=2),
        fact(load=4),
        fact(load=5, insertion_id=None),
    ]
    query_args = given(etl_run_log=log, weather_loads=rows)
    assert values(quality.run_log_health(*query_args)) == [
        (DAY, "weather", "historical", 5, 3, 1, 7, 1800, "late")
    ]
    assert values(quality.run_log_reconcile(*query_args).drop("source", "phase")) == [
        ("run-1", 2, 2, "match"),
        ("run-2", 1, None, "differs"),
        ("run-3", 0, 5, "no_rows"),
        ("run-4", 1, None, "unlogged"),
    ]
    assert values(quality.recent_runs(*query_args), "run_id") == list(zip(range(1, 6)))


def test_refetch_share_threshold_is_inclusive_and_row_counts_avoid_sort(given, capsys):
    query_args = given(air_loads=[fact(1)] * 197 + [fact(2), ahead(2, 5), fact(3)])
    refetched_df = quality.most_refetched_cells(*query_args)
    assert values(refetched_df) == [
        ("air_quality", 1, 197, 200),
        ("air_quality", 2, 2, 200),
    ]
    counts_df = quality.store_row_counts(*query_args)
    assert values(counts_df) == [
        ("air_quality", None, 4, 3, at(0), at(5)),
        ("air_quality", "forecast", 1, 1, at(5), at(5)),
        ("air_quality", "historical", 3, 3, at(0), at(0)),
        ("grid_master", None, 0, 0, None, None),
        ("weather", None, 0, 0, None, None),
    ]
    counts_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and plan.count("FileScan") == 3


def test_refetch_requests_cover_gaps_across_full_history(given):
    start_hour = 24 * (date(2024, 7, 20) - DAY).days
    rows = [
        fact(n, start_hour + hour)
        for n in (1, 2)
        for hour in range(96)
        if (n, hour) != (1, 30)
    ]
    query_args = given(weather_loads=rows, grid_master=[cell(1), cell(2), cell(3)])
    assert values(plans.refetch_requests(*query_args)) == [
        ("weather", date(2024, 7, 20), date(2024, 7, 23), 0, 0, 3),
        ("weather", date(2024, 7, 21), date(2024, 7, 21), 0, 0, 1),
    ]
    one_day_df = plans.refetch_requests(
        *query_args, date(2024, 7, 21), date(2024, 7, 21)
    )
    assert values(one_day_df.filter("source = 'weather'"), "ordinal", "cell_id") == [
        (0, 1),
        (1, 3),
    ]


def test_run_cost_scales_with_variables_and_is_totalled_by_host(given):
    query_args = given(grid_master=[cell(n) for n in range(70)])
    plan_df = plans.request_plan(*query_args).filter(
        "source = 'air_quality' AND batch_no = 1"
    )
    assert values(plan_df, "phase", "first_cell_id", "n_cells", "running_cost") == [
        ("forecast", 50, 20, 170),
        ("historical", 50, 20, 85),
    ]
    assert values(
        plans.run_quota_totals(*query_args), "host", "n_requests", "cost", "day_share"
    ) == [
        ("air", 4, 170, 0.017),
        ("archive", 2, 230, 0.023),
        ("forecast", 2, 230, 0.023),
    ]


def test_orders_split_at_year_boundaries_and_skip_existing_chunks(given):
    date_range = {"start_date": date(2023, 12, 31), "end_date": date(2024, 1, 28)}
    base_order = date_range | {
        "region_name": "north",
        "n_cells": 7,
        "sources": ["weather"],
    }
    commands = [("backfill", None), ("historical", None), ("historical", False)]
    orders = [
        base_order | {"order_id": n, "command": command, "skip_existing": skip_existing}
        for n, (command, skip_existing) in enumerate(commands)
    ]
    december_path = "north/historical/weather/weather_2023-12-31_2023-12-31.csv"
    january_path = "north/historical/weather/weather_2024-01-01_2024-01-28.csv"
    query_args = given(
        job_orders=orders, output_files=[(december_path,), (january_path.upper(),)]
    )
    assert values(plans.pending_chunks(*query_args)) == [
        (december_path, 1, 1, 2, True),
        (january_path, 28, 2, 1, False),
    ]
    assert values(plans.backfill_year_costs(*query_args)) == [
        ("north", 2023, 1, 168, 23),
        ("north", 2024, 1, 4704, 46),
    ]


def test_failures_are_classified_by_untruncated_message(given):
    long_error = "x" * 300 + " MINUTELY"
    attempts = [
        ([long_error, long_error, None], None),
        ([long_error], "hourly"),
        (None, None),
    ]
    requests = [
        (n, "weather", "forecast", DAY, DAY, at(n), *errors)
        for n, errors in enumerate(attempts)
    ]
    assert values(quality.request_failure_classes(*given(fetch_requests=requests))) == [
        ("weather", "fatal", "hourly", 1, 1, 0, at(1)),
        ("weather", "retryable", "x" * 300, 3, 2, 1, at(1)),
    ]

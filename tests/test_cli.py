"""End-to-end CLI tests, from initial setup to reports."""

import json
from datetime import date
from pathlib import Path

import pytest

from hourmesh.cli import main
from hourmesh.config import AIR_QUALITY, Bounds, Settings
from hourmesh.schemas import FETCH_RESPONSES_SCHEMA
from hourmesh.sources.tables import Tables
from tests.builders import NAN, save, values

CONFIG = """
lag_days = 1

[region]
name = "island"
lat_min = 20
lat_max = 20
lon_min = 79
lon_max = 81
resolution_deg = 1

[sources.air_quality]
variables = ["ozone", "pm10"]
bounds = { ozone = [0, 500], pm10 = [0] }
"""


@pytest.fixture
def settings(tmp_path):
    (tmp_path / "settings.toml").write_text(CONFIG)
    return Settings.from_toml(tmp_path / "settings.toml")


@pytest.fixture
def command(spark, tmp_path, warehouse, settings):
    path_args = ["--data", tmp_path, "--warehouse", warehouse.root]
    path_args += ["--config", tmp_path / "settings.toml"]
    tz_args = (
        "--conf",
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}",
    )
    return lambda *args: main([str(arg) for arg in (*path_args, *tz_args, *args)])


def test_settings_override_only_specified_keys(settings):
    air_quality = settings.source("air_quality")
    assert (settings.lag_days, settings.trailing_days, settings.region.name) == (
        1,
        3,
        "island",
    )
    assert air_quality.bounds == (Bounds("ozone", 0, 500), Bounds("pm10", 0))
    assert air_quality.first_day == AIR_QUALITY.first_day


def test_reads_responses_from_json_lines(spark, tmp_path):
    response = {"batch_id": 1, "ordinal": 0, "variables": [[0.5, None, NAN]]}
    (tmp_path / "fetch_responses.json").write_text(json.dumps(response))
    responses_df = Tables(spark, str(tmp_path), "json").responses()
    result_df = responses_df.selectExpr(
        "variables[0][0]", "variables[0][1]", "isnan(variables[0][2])"
    )
    assert tuple(result_df.first()) == (0.5, None, True)

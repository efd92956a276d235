"""Tests for the JDBC sink against an embedded Derby database and a test double."""

import re
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from hourmesh import schemas
from hourmesh.config import AIR_QUALITY, SOURCES, WEATHER
from hourmesh.jobs.publish import create_embedded_database, publish_loads
from hourmesh.sources.tables import Tables
from tests.builders import (
    INF,
    NAN,
    at,
    cell,
    make_grid_master,
    fact,
    loads,
    save,
    values,
)

AIR_QUALITY_QUERY = (
    'SELECT "cell_id", "valid_time", "pm10", "insertion_id" FROM "air_quality"'
)


@pytest.fixture
def database(spark, tmp_path):
    database = create_embedded_database(spark, str(tmp_path / "database"))
    database.create_tables()
    database.upsert_dimension(make_grid_master(spark, 1, 2))
    return database


def test_upsert_is_last_write_wins_and_skips_applied_loads(spark, database):
    rows = [
        fact(1, pm10=1.0),
        fact(2, pm10=2.5),
        fact(1, load=2, pm10=NAN, insertion_id=None),
    ]
    for batch in (rows + rows, rows[:2]):
        database.create_tables()
        database.upsert_loads(AIR_QUALITY, loads(spark, batch, AIR_QUALITY))
        assert values(database.read(AIR_QUALITY_QUERY)) == [
            (1, at(0), None, None),
            (2, at(0), 2.5, "run-1"),
        ]
        assert values(database.applied_loads()) == [
            ("air_quality", 1, 2),
            ("air_quality", 2, 1),
        ]
    database.upsert_dimension(
        make_grid_master(spark, cell(2, state="D'Ārmor"), cell(3, state=None))
    )
    assert values(database.read('SELECT "cell_id", "state" FROM "grid_master"')) == [
        (1, "Northmark"),
        (2, "D'Ārmor"),
        (3, None),
    ]


@pytest.mark.parametrize("bad_row", [fact(2, load=2, pm10=-1.0), fact(404, load=2)])
def test_constraint_violation_rolls_back_entire_load(spark, database, bad_row):
    rows = [fact(1, pm10=1.0), fact(1, load=2, pm10=2.0), bad_row]
    with pytest.raises(Py4JJavaError, match="constraint"):
        database.upsert_loads(AIR_QUALITY, loads(spark, rows, AIR_QUALITY))
    assert values(database.read(AIR_QUALITY_QUERY)) == [(1, at(0), 1, "run-1")]
    assert (
        database.read(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        ).count()
        == 5
    )


def test_publish_reports_rejected_loads_and_continues(spark, database, tmp_path):
    save(tmp_path / "grid_master.parquet", schemas.GRID_MASTER_SCHEMA, [cell(3)])
    rows = [
        fact(3, rain=INF),
        fact(3, load=2, kind="nowcast"),
        fact(3, 1, 3, weather_code=2.5),
    ]
    for source in SOURCES:
        schema = schemas.load_schema(source.variables)
        save(
            tmp_path / f"{source.loads_table}.parquet",
            schema,
            rows if source is WEATHER else [],
        )
    assert values(publish_loads(database, Tables(spark, str(tmp_path)))) == [
        ("weather", 1, "committed", 1, 1, 1, ""),
        ("weather", 2, "rejected", 1, 0, 0, "domain:data_type"),
        ("weather", 3, "committed", 1, 1, 0, ""),
    ]
    assert values(database.read('SELECT "weather_code" FROM "weather"')) == [
        (None,),
        (3,),
    ]


def test_late_arriving_load_inserts_new_keys_without_overwriting_newer_rows(
    spark, database
):
    late_rows = [fact(1, pm10=1.0), fact(2, pm10=1.0)]
    newer_rows = [fact(1, load=2, pm10=2.0)]
    for batch in (newer_rows, late_rows + newer_rows):
        database.upsert_loads(AIR_QUALITY, loads(spark, batch, AIR_QUALITY))
    assert values(database.read(AIR_QUALITY_QUERY)) == [
        (1, at(0), 2, "run-2"),
        (2, at(0), 1, "run-1"),
    ]

"""Builders for small test inputs. All values, names and messages are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourmesh import schemas
from hourmesh.config import TIME_ZONE, WEATHER, Source
from hourmesh.functions.local_time import local_midnight

NAN, INF = float("nan"), float("inf")
DAY = date(2024, 6, 1)


def at(hours: float, day: date = DAY) -> datetime:
    """Return the timestamp `hours` after local midnight on `day`."""
    return local_midnight(day, TIME_ZONE) + timedelta(hours=hours)


def arrow(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts, filling omitted columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow(schema, rows), schema)


def save(path: Path, schema: StructType, rows: Iterable[dict | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(schema, rows), path)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = rows.select(*columns or rows.columns).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def fact(
    cell: int = 1, hour: float = 0, load: int = 1, kind: str = "historical", **given
) -> dict:
    """Build a fact row whose defaults pass every validation rule. `given` adds or overrides fields."""
    return {
        "load_id": load,
        "cell_id": cell,
        "src_lat": 20.0,
        "src_lon": 80.0,
        "valid_time": at(hour),
        "data_type": kind,
        "pipeline_run_id": "test",
        "insertion_id": f"run-{load}",
        "inserted_at": at(200 + load),
    } | given


def loads(
    spark: SparkSession, rows: Iterable[dict], source: Source = WEATHER
) -> DataFrame:
    return make_df(spark, schemas.load_schema(source.variables), rows)


def cell(
    cell_id: int, row: int = 0, col: int = 0, state: str | None = "Northmark", **given
) -> dict:
    return {
        "cell_id": cell_id,
        "latitude": 20 + row / 100,
        "longitude": 80 + col / 100,
        "resolution_deg": 0.01,
        "in_country": state is not None,
        "state": state,
    } | given


def make_grid_master(spark: SparkSession, *cells: dict | int) -> DataFrame:
    rows = [
        cell_or_id if isinstance(cell_or_id, dict) else cell(cell_or_id)
        for cell_or_id in cells
    ]
    return make_df(spark, schemas.GRID_MASTER_SCHEMA, rows)


def make_ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in (*vertices, vertices[0])]


def make_box(west: float, south: float, east: float, north: float) -> list[dict]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_area_rows(*geometries: list) -> list[tuple]:
    return [
        (n, f"state {n}", f"district {n}", polygons)
        for n, polygons in enumerate(geometries)
    ]


def make_postal_line(
    pincode: str, lat: float | str, lon: float | str, place: str = "Town"
) -> str:
    return "\t".join(
        ["ZZ", pincode, place, "S", "01", "D", "2", "", "", str(lat), str(lon), "4"]
    )

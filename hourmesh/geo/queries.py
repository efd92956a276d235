"""Mesh and location reports over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hourmesh.config import WEATHER, Region
from hourmesh.geo import mesh
from hourmesh.operators.merge import union_by_name
from hourmesh.schemas import LINEAGE_COLUMNS, POSTAL_FIELDS_SCHEMA, prepend_columns
from hourmesh.session import new_scratch_path
from hourmesh.sources.tables import TableSource, open_tables
from hourmesh.storage.table import Table

RESOLUTIONS = (1.0, 0.5, 0.25)
_STORED_POINT_COLUMNS = ("cell_id", "latitude AS lat", "longitude AS lon")
_STORED_COLUMN_NAMES = {"lat": "latitude", "lon": "longitude"}

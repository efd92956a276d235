"""Read district boundaries from GeoJSON features with area_id, NAME_1 and NAME_2 properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from hourmesh.schemas import struct

# Polygon and MultiPolygon coordinates differ in nesting depth, so they are first read as raw JSON.
_FEATURE_SCHEMA = struct(
    properties=struct(area_id=LongType(), NAME_1=StringType(), NAME_2=StringType()),
    geometry=struct(type=StringType(), coordinates=StringType()),
)
_MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
_VERTEX_STRUCTS_EXPR = """
    transform(polygons, rings -> transform(rings, ring -> transform(ring, vertex ->
        named_struct('lon', vertex[0], 'lat', vertex[1]))))
"""


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    """Read areas as a FeatureCollection for `.geojson` paths, else as newline-delimited GeoJSON."""
    reader = read_feature_collection if path.endswith(".geojson") else read_features
    return reader(spark, path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read areas from newline-delimited GeoJSON, which Spark can split across tasks."""
    features = spark.read.json(path, _FEATURE_SCHEMA, mode="FAILFAST")
    missing_id_error = F.raise_error(F.lit("a feature lacks the property area_id"))
    return _parse_areas(features, F.coalesce("properties.area_id", missing_id_error))


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read areas from one FeatureCollection. A missing area_id defaults to the feature's index."""
    schema = struct(features=ArrayType(_FEATURE_SCHEMA))
    document = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    features = document.select(F.posexplode("features")).select("pos", "col.*")
    return _parse_areas(features, F.coalesce("properties.area_id", "pos"))


def _parse_areas(features: DataFrame, area_id: Column) -> DataFrame:
    geometry_type = F.col("geometry.type")
    coordinates_json = F.col("geometry.coordinates")
    multipolygon = (
        F.when(geometry_type == "MultiPolygon", coordinates_json)
        .when(
            geometry_type == "Polygon",
            F.concat(F.lit("["), coordinates_json, F.lit("]")),
        )
        .otherwise(
            F.raise_error(F.lit("a feature is neither a Polygon nor a MultiPolygon"))
        )
    )
    parsed = features.select(
        area_id.alias("area_id"),
        F.col("properties.NAME_1").alias("name_1"),
        F.col("properties.NAME_2").alias("name_2"),
        F.from_json(multipolygon, _MULTIPOLYGON_TYPE, {"mode": "FAILFAST"}).alias(
            "polygons"
        ),
    )
    return parsed.withColumn("polygons", F.expr(_VERTEX_STRUCTS_EXPR))

"""Cluster grid cells into climate zones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from hourmesh.analytics.views import filter_historical
from hourmesh.functions.values import finite_or_null
from hourmesh.schemas import struct
from hourmesh.session import materialize

CLIMATE_FEATURES = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "rain": "precipitation",
    "wind": "wind_speed_10m",
}
CENTROIDS_SCHEMA = struct(
    zone_id=IntegerType(),
    n_cells=LongType(),
    **dict.fromkeys(CLIMATE_FEATURES, DoubleType()),
)


def assign_zones(weather: DataFrame, n_zones: int, seed: int = 1) -> DataFrame:
    """Return each cell's feature means and its `zone_id` from k-means on the standardised means.

    Cells with a missing feature are dropped. With few distinct cells, the result may have fewer
    than `n_zones` zones.
    """
    means = [
        F.avg(finite_or_null(variable)).alias(feature)
        for feature, variable in CLIMATE_FEATURES.items()
    ]
    cells = materialize(
        filter_historical(weather).groupBy("cell_id").agg(*means).dropna()
    )
    feature_stats = cells.agg(
        *[
            F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c))
            for c in CLIMATE_FEATURES
        ]
    ).first()
    scaled_features = [
        (F.col(feature) - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(
            CLIMATE_FEATURES, feature_stats
        )
        if has_variance
    ]
    if not scaled_features:
        return cells.withColumn("zone_id", F.lit(0))
    features_df = cells.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=n_zones, seed=seed, maxIter=200, tol=1e-3, predictionCol="zone_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def compute_zone_centroids(cells: DataFrame) -> DataFrame:
    """Return each zone's cell count and feature means in their original units."""
    means = [F.avg(feature).alias(feature) for feature in CLIMATE_FEATURES]
    return cells.groupBy("zone_id").agg(F.count("*").alias("n_cells"), *means)

"""Completeness of historical data by time zone and calendar day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.functions.local_time import day_start, local_day


def compute_daily_coverage(cell_hours: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Compute the day boundaries, expected hours, and row and cell counts per time zone and day.

    `cell_hours` has one row per cell and hour. Days with a DST transition are shorter or longer.
    """
    days = [
        F.struct(F.lit(zone).alias("time_zone"), local_day(zone=zone))
        for zone in set(zones)
    ]
    start, end = (
        day_start(F.date_add("local_day", n), F.col("time_zone")) for n in (0, 1)
    )
    expected_hours = ((F.unix_seconds(end) - F.unix_seconds(start)) / 3_600).cast("int")
    return (
        cell_hours.select("cell_id", F.inline(F.array(*days)))
        .groupBy("time_zone", "local_day", "cell_id")
        .count()
        .groupBy("time_zone", "local_day")
        .agg(
            start.alias("day_start"),
            end.alias("day_end"),
            expected_hours.alias("expected_hours"),
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_cells"),
            F.count_if(F.col("count") >= expected_hours).alias("n_complete"),
        )
    )

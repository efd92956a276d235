"""Air quality indices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# The overall `us_aqi` should equal the maximum of these sub-indices.
US_SUB_INDICES = (
    "us_aqi_pm2_5",
    "us_aqi_pm10",
    "us_aqi_nitrogen_dioxide",
    "us_aqi_ozone",
    "us_aqi_sulphur_dioxide",
    "us_aqi_carbon_monoxide",
)
UNHEALTHY_US_AQI = 150

# National AQI levels and each pollutant's concentration breakpoints, in micrograms per cubic metre.
NATIONAL_LEVELS = (0, 50, 100, 200, 300, 400)
NATIONAL_BREAKPOINTS = {
    "pm2_5": (0, 30, 60, 90, 120, 250),
    "pm10": (0, 50, 100, 250, 350, 430),
    "nitrogen_dioxide": (0, 40, 80, 180, 280, 400),
    "sulphur_dioxide": (0, 40, 80, 380, 800, 1600),
    "ozone": (0, 50, 100, 168, 208, 748),
    "carbon_monoxide": (0, 1000, 2000, 10000, 17000, 34000),
}


def national_sub_index(pollutant: str) -> Column:
    """Compute the national AQI sub-index from the pollutant's concentration column.

    Interpolates linearly between breakpoints and extrapolates the last segment beyond them.
    """
    segments = zip(pairwise(NATIONAL_BREAKPOINTS[pollutant]), pairwise(NATIONAL_LEVELS))
    *bounded_exprs, (_, last_expr) = [
        (
            high,
            f"{aqi_low} + ({pollutant} - {low}) * {aqi_high - aqi_low} / {high - low}",
        )
        for (low, high), (aqi_low, aqi_high) in segments
    ]
    cases = " ".join(
        f"WHEN {pollutant} <= {high} THEN {expr}" for high, expr in bounded_exprs
    )
    return F.expr(f"CASE {cases} ELSE {last_expr} END")


def argmax_column_name(columns: Sequence[str]) -> Column:
    """Return the name of the column with the largest value, or null if all are null.

    Ties resolve to the first column listed.
    """
    position = F.array_position(F.array(*columns), F.greatest(*columns))
    return F.get(F.lit(list(columns)), position.cast("int") - 1)

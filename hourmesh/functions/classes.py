"""Classification of weather codes, wind directions and request failures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive WMO weather code ranges, as (first code, last code, class).
WEATHER_CODE_BANDS = (
    (0, 0, "clear"),
    (1, 3, "partly_cloudy"),
    (45, 45, "fog"),
    (48, 48, "fog"),
    (51, 67, "drizzle_rain"),
    (71, 77, "snow"),
    (80, 82, "showers"),
    (95, 99, "thunderstorm"),
)
COMPASS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
CALM_BELOW_KMH = 1

# Error messages are truncated to this many characters in logs and reports.
MAX_ERROR_LENGTH = 300


def weather_class(code: Column) -> Column:
    """Classify a WMO weather code. Fractional codes are rounded half away from zero."""
    rounded = F.round(code)
    cases = [
        F.when(rounded.between(low, high), label)
        for low, high, label in WEATHER_CODE_BANDS
    ]
    return F.coalesce(*cases, F.lit("unknown"))


def wind_sector(speed: Column, direction: Column) -> Column:
    """Return the compass sector nearest to a direction in degrees, or 'calm' at low wind speed."""
    sector_width = 360 / len(COMPASS)
    sector_index = F.floor((direction.cast("double") + sector_width / 2) / sector_width)
    sector = F.lit(list(COMPASS))[F.pmod(sector_index, F.lit(len(COMPASS))).cast("int")]
    return F.when(speed < CALM_BELOW_KMH, "calm").otherwise(sector)


def failure_class(message: Column) -> Column:
    """Classify an error message as 'retryable' or 'fatal'.

    Only the per-minute quota resets soon enough to be worth a retry.
    """
    return F.when(message.rlike("(?i)minutely"), "retryable").otherwise("fatal")

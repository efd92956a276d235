"""Local date and time helpers using the time zone set in `spark.hourmesh.timeZone`.

Results are independent of the Spark session time zone and the system time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hourmesh.config import TIME_ZONE, TIME_ZONE_SETTING

SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US


def get_local_time_zone() -> str:
    return SparkSession.active().conf.get(TIME_ZONE_SETTING, TIME_ZONE)


def local_day(
    timestamp: Column | str = "valid_time", zone: str | None = None
) -> Column:
    """Return the local calendar date of a timestamp."""
    epoch_days = F.floor(_local_epoch_seconds(timestamp, zone) / 86_400)
    return F.date_from_unix_date(epoch_days.cast("int")).alias("local_day")


def local_hour(
    timestamp: Column | str = "valid_time", zone: str | None = None
) -> Column:
    """Return the local hour of day (0-23) of a timestamp."""
    epoch_hours = F.floor(_local_epoch_seconds(timestamp, zone) / 3_600)
    return F.pmod(epoch_hours, F.lit(24)).cast("int").alias("local_hour")


def local_midnight(day: date, zone: str | None = None) -> datetime:
    """Return the start of a local day as a UTC datetime."""
    return datetime.combine(
        day, time.min, ZoneInfo(zone or get_local_time_zone())
    ).astimezone(UTC)


def day_start(day: Column, zone: Column | str | None = None) -> Column:
    """Return the UTC timestamp of local midnight for a date column."""
    midnight = F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)
    return F.to_utc_timestamp(midnight, get_local_time_zone() if zone is None else zone)


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + F.lit(HOUR_US) * hours)


def inclusive_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end`, inclusive."""
    return F.datediff(end, start) + 1


def _local_epoch_seconds(timestamp: Column | str, zone: str | None) -> Column:
    return F.unix_seconds(
        F.from_utc_timestamp(timestamp, zone or get_local_time_zone())
    )

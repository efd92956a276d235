"""Source definitions, region configuration and deployment settings."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, replace
from datetime import date
from pathlib import Path
from typing import NamedTuple
from zoneinfo import ZoneInfo

HISTORICAL = "historical"
FORECAST = "forecast"
DATA_TYPES = (HISTORICAL, FORECAST)

# Default time zone for request windows and daily reports. Can be overridden per session.
TIME_ZONE = "Asia/Kolkata"
TIME_ZONE_SETTING = "spark.hourmesh.timeZone"

CELLS_PER_REQUEST = 50

# Default resolution of the fine mesh for requested and stored cells. Can be overridden per job.
MESH_STEP_DEG = 0.01

# Maximum distance, in degrees, for assigning a cell the pincode of its nearest postal centroid.
PINCODE_MAX_DISTANCE_DEG = 0.6

# The hourly variables of each source, in the order of the series in its responses.
WEATHER_VARIABLES = tuple("""
    temperature_2m relative_humidity_2m dew_point_2m apparent_temperature wet_bulb_temperature_2m
    pressure_msl surface_pressure
    precipitation rain showers snowfall snow_depth weather_code
    cloud_cover cloud_cover_low cloud_cover_mid cloud_cover_high
    et0_fao_evapotranspiration vapour_pressure_deficit total_column_integrated_water_vapour
    boundary_layer_height
    wind_speed_10m wind_speed_100m wind_direction_10m wind_direction_100m wind_gusts_10m
    soil_temperature_0_to_7cm soil_temperature_7_to_28cm soil_temperature_28_to_100cm
    soil_temperature_100_to_255cm
    soil_moisture_0_to_7cm soil_moisture_7_to_28cm soil_moisture_28_to_100cm
    soil_moisture_100_to_255cm
    shortwave_radiation direct_radiation diffuse_radiation direct_normal_irradiance
    terrestrial_radiation
    shortwave_radiation_instant direct_radiation_instant diffuse_radiation_instant
    direct_normal_irradiance_instant terrestrial_radiation_instant
    is_day sunshine_duration
    """.split())
AIR_VARIABLES = tuple("""
    pm10 pm2_5 carbon_monoxide nitrogen_dioxide sulphur_dioxide ozone
    aerosol_optical_depth dust uv_index
    us_aqi us_aqi_pm2_5 us_aqi_pm10 us_aqi_nitrogen_dioxide us_aqi_ozone us_aqi_sulphur_dioxide
    us_aqi_carbon_monoxide european_aqi
    """.split())


class Bounds(NamedTuple):
    """A column's physically valid range, inclusive. `high=None` means no upper bound."""

    column: str
    low: float
    high: float | None = None


# Valid source coordinates: the country's bounding box, padded for coarse model grids.
COORDINATE_BOUNDS = (Bounds("src_lat", 6, 38), Bounds("src_lon", 67, 98))


@dataclass(frozen=True)
class Source:
    """An hourly data source. Determines its store's schema, validation rules and request costs."""

    name: str
    variables: tuple[str, ...]
    bounds: tuple[Bounds, ...]
    pipeline_run_id: str
    first_day: date
    history_host: str
    forecast_host: str
    loads_table: str
    archive_table: str
    forecast_days: int = 7
    max_forecast_days: int | None = None

    def host(self, data_type: str) -> str:
        """Return the host that serves this data type. Quotas are counted per host."""
        return self.history_host if data_type == HISTORICAL else self.forecast_host


WEATHER = Source(
    name="weather",
    variables=WEATHER_VARIABLES,
    bounds=(
        *COORDINATE_BOUNDS,
        Bounds("relative_humidity_2m", 0, 100),
        Bounds("cloud_cover", 0, 100),
        Bounds("wind_direction_10m", 0, 360),
        Bounds("precipitation", 0),
        Bounds("wind_speed_10m", 0),
    ),
    pipeline_run_id="weather_daily_v1",
    first_day=date(1940, 1, 1),
    history_host="archive",
    forecast_host="forecast",
    loads_table="weather_loads",
    archive_table="weather_archive",
)
AIR_QUALITY = Source(
    name="air_quality",
    variables=AIR_VARIABLES,
    bounds=(
        *COORDINATE_BOUNDS,
        Bounds("pm2_5", 0),
        Bounds("pm10", 0),
        Bounds("us_aqi", 0),
        Bounds("ozone", 0),
    ),
    pipeline_run_id="airquality_daily_v1",
    first_day=date(2022, 8, 1),
    history_host="air",
    forecast_host="air",
    loads_table="air_loads",
    archive_table="air_archive",
    max_forecast_days=7,
)
SOURCES = (WEATHER, AIR_QUALITY)


@dataclass(frozen=True)
class Region:
    """A bounding box with its mesh resolution and cell filtering options."""

    name: str = "country"
    lat_min: float = 6.5
    lat_max: float = 37.5
    lon_min: float = 68.0
    lon_max: float = 97.5
    resolution_deg: float = 0.5
    country_only: bool = True
    buffer_deg: float = 0.0

    def __post_init__(self) -> None:
        if self.resolution_deg <= 0:
            raise ValueError(
                f"resolution_deg must be positive, got {self.resolution_deg}"
            )
        if self.lat_min > self.lat_max or self.lon_min > self.lon_max:
            raise ValueError(f"the box of region {self.name!r} is reversed")


@dataclass(frozen=True)
class Settings:
    """Settings for the recurring jobs.

    Historical data is final only after `lag_days`. Each run loads `trailing_days` days up to that
    cutoff, so consecutive runs overlap and pick up revisions.
    """

    sources: tuple[Source, ...] = SOURCES
    region: Region = Region()
    lag_days: int = 5
    trailing_days: int = 3
    cells_per_request: int = CELLS_PER_REQUEST
    time_zone: str = TIME_ZONE

    def __post_init__(self) -> None:
        ZoneInfo(self.time_zone)
        for name, minimum in (
            ("lag_days", 0),
            ("trailing_days", 1),
            ("cells_per_request", 1),
        ):
            if getattr(self, name) < minimum:
                raise ValueError(f"{name} must be at least {minimum}")

    def source(self, name: str) -> Source:
        for source in self.sources:
            if source.name == name:
                return source
        raise ValueError(f"unknown source {name!r}")

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load overrides from a TOML file: top-level fields, `[region]` and `[sources.<name>]`."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        sources = {source.name: source for source in SOURCES}
        for name, fields in overrides.pop("sources", {}).items():
            if "variables" in fields:
                fields["variables"] = tuple(fields["variables"])
            if "bounds" in fields:
                fields["bounds"] = tuple(
                    Bounds(c, *limits) for c, limits in fields["bounds"].items()
                )
            sources[name] = replace(cls().source(name), **fields)
        return cls(
            tuple(sources.values()), Region(**overrides.pop("region", {})), **overrides
        )


DEFAULTS = Settings()

"""Summary tables built from streams of ingested rows and sent requests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    TimestampType,
)

from hourmesh.config import DATA_TYPES, FORECAST, HISTORICAL
from hourmesh.functions.air_index import UNHEALTHY_US_AQI
from hourmesh.functions.cost import HOUR_QUOTA, calls
from hourmesh.functions.local_time import day_start, local_day
from hourmesh.functions.values import finite_or_null, nan_as_null
from hourmesh.operators.joins import join_dimension
from hourmesh.plans.requests import with_cost
from hourmesh.schemas import struct
from hourmesh.session import materialize
from hourmesh.storage.table import Table
from hourmesh.storage.warehouse import hourly_table, zone_bytes
from hourmesh.streaming.feeds import StreamJob

_AIR_HOURS_SCHEMA = struct(
    cell_id=LongType(),
    valid_time=TimestampType(),
    data_type=StringType(),
    load_id=LongType(),
    pm2_5=FloatType(),
    us_aqi=FloatType(),
)
_DISTRICT_DAYS_SCHEMA = struct(
    state=StringType(),
    district=StringType(),
    data_type=StringType(),
    local_day=DateType(),
    n_hours=LongType(),
    mean_pm2_5=DoubleType(),
    max_aqi=DoubleType(),
    n_unhealthy=LongType(),
)
_CONDITIONS_SCHEMA = struct(
    cell_id=LongType(),
    observed_until=TimestampType(),
    forecast_until=TimestampType(),
    temperature_2m=FloatType(),
    last_fetched_at=TimestampType(),
)
_COSTS_SCHEMA = struct(
    batch_id=LongType(),
    host=StringType(),
    sent_at=TimestampType(),
    units=LongType(),
    has_failed=BooleanType(),
)
_QUOTA_HOURS_SCHEMA = struct(
    host=StringType(),
    window_start=TimestampType(),
    n_requests=LongType(),
    n_failed=LongType(),
    cost=DoubleType(),
    over_quota=BooleanType(),
)


class DistrictAirQuality(StreamJob):
    """Daily air quality per district, from rows that later loads may revise.

    A maximum cannot be retracted, so the latest row for each hour is stored in a narrow table,
    from which the districts and days affected by each micro-batch are recomputed.
    """

    @property
    def hours(self) -> Table:
        return hourly_table(self.spark, f"{self.root}/hours", _AIR_HOURS_SCHEMA)

    @property
    def table(self) -> Table:
        key = _DISTRICT_DAYS_SCHEMA.names[:4]
        return Table(
            self.spark,
            f"{self.root}/days",
            _DISTRICT_DAYS_SCHEMA,
            key,
            F.col("local_day"),
        )

    def start(self, air_df: DataFrame, grid_master_df: DataFrame) -> StreamingQuery:
        cells_df = grid_master_df.select(
            "cell_id", F.struct("state", "district").alias("area")
        )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.hours.upsert_ranked(batch_df, F.desc("load_id"))
            start_of_day = day_start(local_day()).alias("valid_time")
            cell_days_df = batch_df.select(
                "cell_id", "data_type", start_of_day
            ).distinct()
            area_days_df = (
                join_dimension(cell_days_df, cells_df, ["cell_id"], "inner")
                .drop("cell_id")
                .distinct()
            )
            affected_df = materialize(
                join_dimension(cells_df, materialize(area_days_df), ["area"], "inner")
            )
            hourly_df = self.hours.read(self.hours.partitions_of(affected_df)).select(
                "*", local_day()
            )
            lookup_df = affected_df.select(
                "cell_id", "data_type", local_day(), "area.*"
            )
            daily_df = _aggregate_district_days(
                hourly_df.join(lookup_df, ["cell_id", "data_type", "local_day"])
            )
            self.table.upsert_ranked(
                daily_df, partitions=self.table.partitions_of(lookup_df)
            )

        return self._for_each_increment(
            air_df.select(*_AIR_HOURS_SCHEMA.names), process_batch
        )


def _aggregate_district_days(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.groupBy("state", "district", "data_type", "local_day").agg(
        F.count("*").alias("n_hours"),
        F.avg(finite_or_null("pm2_5")).alias("mean_pm2_5"),
        F.max(finite_or_null("us_aqi")).alias("max_aqi"),
        F.count_if(finite_or_null("us_aqi") > UNHEALTHY_US_AQI).alias("n_unhealthy"),
    )


class LatestConditions(StreamJob):
    """Latest observation and forecast horizon per cell. The state is one row of maxima per cell."""

    @property
    def table(self) -> Table:
        path = f"{self.root}/conditions"
        max_part_bytes = zone_bytes(self.spark)
        return Table(
            self.spark, path, _CONDITIONS_SCHEMA, ["cell_id"], zone_bytes=max_part_bytes
        )

    def start(self, weather_df: DataFrame) -> StreamingQuery:
        data_type = F.col("data_type")
        reading = F.struct("valid_time", "load_id", nan_as_null("temperature_2m"))
        latest_observation = F.max(F.when(data_type == HISTORICAL, reading))
        conditions_df = (
            weather_df.filter(data_type.isin(*DATA_TYPES))
            .groupBy("cell_id")
            .agg(
                latest_observation["valid_time"].alias("observed_until"),
                F.max(F.when(data_type == FORECAST, F.col("valid_time"))).alias(
                    "forecast_until"
                ),
                latest_observation["temperature_2m"].alias("temperature_2m"),
                F.max("inserted_at").alias("last_fetched_at"),
            )
        )
        # Materialize the updated cells once, because evaluating them advances the streaming state.
        return self._for_each_increment(
            conditions_df,
            lambda updated_df, _: self.table.upsert(materialize(updated_df)),
        )

    def serve(self, expected_until: datetime) -> DataFrame:
        """Read the table, flagging cells as `stale` unless observed up to `expected_until`."""
        is_stale = F.col("observed_until") < expected_until
        return self.table.read().withColumn("stale", F.coalesce(is_stale, F.lit(True)))


class HourlyQuotaUsage(StreamJob):
    """Weighted calls per host over one-hour windows that slide every 15 minutes.

    Requests can arrive arbitrarily late, so windows could never be evicted from executor state.
    Instead, costs are stored in a table partitioned by day, and each micro-batch re-aggregates
    only the days its requests affect.
    """

    @property
    def costs(self) -> Table:
        return Table(
            self.spark,
            f"{self.root}/costs",
            _COSTS_SCHEMA,
            ["batch_id"],
            _utc_day("sent_at"),
        )

    @property
    def table(self) -> Table:
        path = f"{self.root}/hours"
        return Table(
            self.spark, path, _QUOTA_HOURS_SCHEMA, partition=_utc_day("window_start")
        )

    def start(
        self, requests_df: DataFrame, request_cells_df: DataFrame
    ) -> StreamingQuery:
        sliding_window = F.window("sent_at", "1 hour", "15 minutes")

        def process_batch(batch_df: DataFrame, _: int) -> None:
            window_start_day = _utc_day("window.start")
            aggregates = (
                F.min("batch_id"),
                F.max("batch_id"),
                F.collect_set(window_start_day),
            )
            min_id, max_id, affected_days = (
                batch_df.select("batch_id", sliding_window).agg(*aggregates).first()
            )
            cells_df = request_cells_df.filter(
                F.col("batch_id").between(min_id, max_id)
            )
            costs_df = with_cost(batch_df, cells_df).withColumn(
                "has_failed", F.isnotnull("error")
            )
            self.costs.upsert_ranked(
                costs_df, partitions=self.costs.partitions_of(batch_df)
            )
            days_to_read = {
                str(date.fromisoformat(day) + timedelta(n))
                for day in affected_days
                for n in (0, 1)
            }
            self.table.write(
                self.costs.read(days_to_read)
                .groupBy("host", sliding_window)
                .agg(
                    F.col("window.start").alias("window_start"),
                    F.count("*").alias("n_requests"),
                    F.count_if("has_failed").alias("n_failed"),
                    calls(F.sum("units")).alias("cost"),
                    (F.sum("units") > HOUR_QUOTA.units).alias("over_quota"),
                )
                .filter(window_start_day.isin(affected_days))
            )

        return self._for_each_increment(requests_df, process_batch)


def _utc_day(timestamp_column: str) -> Column:
    return local_day(timestamp_column, "UTC").cast("string")

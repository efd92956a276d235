"""Incremental join of weather and air quality stream rows from the same run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    FloatType,
    LongType,
    StringType,
    TimestampType,
)

from hourmesh.functions.values import nan_as_null
from hourmesh.operators.joins import measure_size_bytes
from hourmesh.operators.sizing import estimate_task_count
from hourmesh.schemas import FACT_KEY, struct
from hourmesh.session import materialize
from hourmesh.storage.table import Table
from hourmesh.storage.warehouse import hourly_table
from hourmesh.streaming.feeds import StreamJob

_SHARED_COLUMNS = {
    "insertion_id": StringType(),
    "cell_id": LongType(),
    "valid_time": TimestampType(),
    "data_type": StringType(),
}
_ARRIVALS_SCHEMA = struct(
    **_SHARED_COLUMNS,
    is_weather=BooleanType(),
    load_id=LongType(),
    value=FloatType(),
    arrived=LongType(),
)


@dataclass(frozen=True)
class WeatherAirJoiner(StreamJob):
    """Joins weather and air quality rows on run and fact key, appending each pair exactly once.

    Either side can arrive arbitrarily late, so no row can be evicted. Spark's stream-stream join
    would keep every row in executor state indefinitely. Instead, rows are stored in a table with
    the micro-batch in which they first arrived. Each micro-batch reads only the days and zones it
    affects, and adds only the pairs that involve its new rows.
    """

    weather_variable: str = "wind_speed_10m"
    air_variable: str = "pm2_5"

    @property
    def arrivals(self) -> Table:
        key = (*FACT_KEY, "insertion_id", "is_weather", "load_id")
        return hourly_table(self.spark, f"{self.root}/arrivals", _ARRIVALS_SCHEMA, key)

    @property
    def table(self) -> Table:
        variables = dict.fromkeys(
            (self.weather_variable, self.air_variable), FloatType()
        )
        schema = struct(
            weather_load_id=LongType(),
            air_load_id=LongType(),
            **_SHARED_COLUMNS,
            **variables,
        )
        key = (*FACT_KEY, "weather_load_id", "air_load_id")
        return hourly_table(self.spark, f"{self.root}/pairs", schema, key)

    def start(self, weather_df: DataFrame, air_df: DataFrame) -> StreamingQuery:
        def prepare_stream(
            loads_df: DataFrame, variable: str, is_weather: bool
        ) -> DataFrame:
            return loads_df.filter("insertion_id IS NOT NULL").select(
                *_SHARED_COLUMNS,
                F.lit(is_weather).alias("is_weather"),
                "load_id",
                nan_as_null(variable).alias("value"),
            )

        combined_df = prepare_stream(weather_df, self.weather_variable, True).union(
            prepare_stream(air_df, self.air_variable, False)
        )
        return self._for_each_increment(combined_df, self._pair)

    def _pair(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        arrivals = self.arrivals
        affected_parts = arrivals.partitions_of(batch_df)
        tagged_df = batch_df.withColumn("arrived", F.lit(micro_batch_id))
        arrivals.upsert_ranked(tagged_df, F.asc("arrived"), partitions=affected_parts)
        arrivals_df = arrivals.read(affected_parts)
        task_count = estimate_task_count(self.spark, measure_size_bytes(arrivals_df))

        def prepare_join_side(prefix: str, condition: str, variable: str) -> DataFrame:
            renames = {
                "load_id": f"{prefix}_load_id",
                "value": variable,
                "arrived": f"{prefix}_arrived",
            }
            side_df = (
                arrivals_df.filter(condition)
                .drop("is_weather")
                .withColumnsRenamed(renames)
            )
            return side_df.repartition(task_count, *_SHARED_COLUMNS)

        weather_df = prepare_join_side("weather", "is_weather", self.weather_variable)
        air_df = prepare_join_side("air", "NOT is_weather", self.air_variable)
        is_new = F.lit(micro_batch_id).isin(
            F.col("weather_arrived"), F.col("air_arrived")
        )
        pairs_df = weather_df.join(air_df.hint("merge"), list(_SHARED_COLUMNS)).filter(
            is_new
        )
        self.table.upsert_ranked(materialize(pairs_df.select(*self.table.schema.names)))

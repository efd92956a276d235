"""Resolve job orders into the date windows to fetch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmesh.config import DEFAULTS, FORECAST, HISTORICAL, SOURCES, Settings, Source
from hourmesh.functions.local_time import inclusive_days

# The recurring commands that include each phase, and each source's forecast horizon column.
PHASE_COMMANDS = {
    HISTORICAL: ["run", "all", "daily"],
    FORECAST: ["run", "all", "forecast"],
}
HORIZON_COLUMNS = {"weather": "weather_days", "air_quality": "air_days"}


def resolve_recurring_windows(
    orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fetch window and output tag for each recurring order, phase and source.

    `window_end` is null if the horizon extends beyond the year 9999.
    """

    def build_window(phase: str, source: Source, start: Column, days: Column) -> Column:
        return F.struct(
            F.lit(phase).alias("phase"),
            F.lit(source.name).alias("source"),
            start.alias("window_start"),
            F.when(F.col("command").isin(PHASE_COMMANDS[phase]), days).alias("n_days"),
        )

    history_start = F.date_sub(
        "run_date", settings.lag_days + settings.trailing_days - 1
    )
    windows = []
    for source in settings.sources:
        windows.append(
            build_window(
                HISTORICAL, source, history_start, F.lit(settings.trailing_days)
            )
        )
        windows.append(
            build_window(FORECAST, source, F.col("run_date"), _forecast_horizon(source))
        )
    within_max_date = F.col("n_days") <= inclusive_days(
        "window_start", F.expr("DATE '9999-12-31'")
    )
    end = F.when(within_max_date, F.date_add("window_start", F.col("n_days") - 1))
    tag = F.when(
        F.col("phase") == FORECAST, _build_tag("source", "phase", "window_start")
    ).otherwise(_build_tag("source", "window_start", end))
    return (
        orders.dropna(subset="run_date")
        .select("order_id", F.inline(F.array(*windows)))
        .filter("n_days > 0")
        .withColumns({"window_end": end, "tag": tag})
        .select(
            "order_id", "phase", "source", "window_start", "window_end", "n_days", "tag"
        )
    )


def _forecast_horizon(source: Source) -> Column:
    """Return the horizon, capped per source. Null, zero and the `all` command use the default."""
    requested_days = F.col(HORIZON_COLUMNS[source.name])
    has_override = (F.col("command") != "all") & (requested_days != 0)
    days = F.when(has_override, requested_days).otherwise(source.forecast_days)
    return F.least(days, F.lit(source.max_forecast_days))


def _build_tag(*parts: Column | str) -> Column:
    return F.concat_ws("_", *parts)


def split_into_month_chunks(
    ranges: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Split `start_date`..`end_date` into chunks of `chunk_months` calendar months, per source.

    Adds source, chunk_start, chunk_end, n_days and tag. Null `chunk_months` means 1 and null
    `sources` means all sources. Ranges are split before clipping to the source's first day, so
    later boundaries align across sources. A reversed range or a step below 1 produces no rows.
    """
    step = F.coalesce("chunk_months", F.lit(1))
    first_month = F.trunc("start_date", "month")
    months = _month_number("end_date") - _month_number("start_date")
    last_chunk_no = F.floor(F.try_divide(months, step)).cast("int")
    chunk_no = F.col("chunk_no")
    chunk_start = F.greatest(
        F.add_months(first_month, chunk_no * step), "start_date", "first_day"
    )
    chunk_end = F.when(chunk_no == last_chunk_no, F.col("end_date")).otherwise(
        F.date_sub(F.add_months(first_month, (chunk_no + 1) * step), 1)
    )
    source_structs = [
        F.struct(
            F.lit(source.name).alias("source"),
            F.lit(source.first_day).alias("first_day"),
        )
        for source in sources
    ]
    return (
        ranges.filter((F.col("start_date") <= F.col("end_date")) & (step >= 1))
        .select("*", F.inline(F.array(*source_structs)))
        .filter("sources IS NULL OR array_contains(sources, source)")
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no)))
        .withColumns({"chunk_start": chunk_start, "chunk_end": chunk_end})
        .filter("chunk_start <= chunk_end")
        .withColumn("n_days", inclusive_days("chunk_start", "chunk_end"))
        .withColumn("tag", _build_tag("source", "chunk_start", "chunk_end"))
        .drop("first_day", "chunk_no")
    )


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def plan_historical_chunks(orders: DataFrame) -> DataFrame:
    """Split all orders for the `historical` command into chunks."""
    return split_into_month_chunks(orders.filter(F.col("command") == "historical"))


def find_pending_chunks(orders: DataFrame, output_files: DataFrame) -> DataFrame:
    """Return the chunk files to create or overwrite, with their order count and first order ID.

    Orders are aggregated per file first, so a region with many orders does not skew the join.
    """
    chunk_keys = ["source", "chunk_start", "chunk_end"]
    path = F.format_string(
        "%s/historical/%s/%s.csv", "region_name", "source", _build_tag(*chunk_keys)
    )
    should_overwrite = ~F.coalesce("skip_existing", F.lit(True))
    requested_files = (
        plan_historical_chunks(orders)
        .groupBy("region_name", *chunk_keys, "n_days")
        .agg(
            path.alias("file_path"),
            F.count("*").alias("n_all"),
            F.min("order_id").alias("first_of_all"),
            F.count_if(should_overwrite).alias("n_insisting"),
            F.min(F.when(should_overwrite, F.col("order_id"))).alias("first_insisting"),
        )
    )
    return (
        requested_files.join(
            output_files.selectExpr("file_path", "true AS rewrite"), "file_path", "left"
        )
        .fillna(False, ["rewrite"])
        .selectExpr(
            "file_path",
            "n_days",
            "if(rewrite, n_insisting, n_all) AS n_orders",
            "if(rewrite, first_insisting, first_of_all) AS first_order_id",
            "rewrite",
        )
        .filter("n_orders > 0")
    )

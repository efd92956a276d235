"""Request batching, and per-host quota usage for planned and sent requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmesh.config import (
    CELLS_PER_REQUEST,
    DATA_TYPES,
    DEFAULTS,
    HISTORICAL,
    SOURCES,
    Settings,
    Source,
)
from hourmesh.functions.cost import (
    DAY_QUOTA,
    HOUR_QUOTA,
    MINUTE_QUOTA,
    MONTH_QUOTA,
    calls,
    cost_units,
    serving_host,
    variable_count,
)
from hourmesh.functions.local_time import SECOND_US, inclusive_days, local_day
from hourmesh.operators.joins import join_dimension
from hourmesh.operators.ordering import with_running_total
from hourmesh.session import materialize

ROLLING_QUOTAS = (MINUTE_QUOTA, HOUR_QUOTA, DAY_QUOTA)
_RUNS_PER_MONTH = MONTH_QUOTA.seconds // DAY_QUOTA.seconds


def assign_batches(cells: DataFrame, batch_size: int = CELLS_PER_REQUEST) -> DataFrame:
    """Add each cell's `batch_no` and its `ordinal` within the batch, ordered by `cell_id`."""
    ranked = with_running_total(cells, ["cell_id"], F.lit(1), "rank")
    return ranked.selectExpr(
        *cells.columns, *_batch_position_exprs("rank - 1", batch_size)
    )


def _batch_position_exprs(position: str, size: int) -> list[str]:
    return [
        f"({position}) DIV {size} AS batch_no",
        f"int(({position}) % {size}) AS ordinal",
    ]


def plan_run(cells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return every request in one run over the cells, with its cost and its host's running cost.

    All cells in a phase cost the same, so the running cost is derived from the running cell count.
    """
    batches = (
        assign_batches(cells.select("cell_id"), settings.cells_per_request)
        .groupBy("batch_no")
        .agg(
            F.min("cell_id").alias("first_cell_id"),
            F.max("cell_id").alias("last_cell_id"),
            F.count("*").cast("int").alias("n_cells"),
        )
    )
    total_cells = F.lit(cells.count())
    cumulative_cells = F.col("batch_no") * settings.cells_per_request + F.col("n_cells")
    units_by_host, requests = {}, []
    for source, phase, days in _get_run_phases(settings):
        cost_args = (len(source.variables), days)
        prior_units = units_by_host.get(source.host(phase), 0)
        requests.append(
            F.struct(
                F.lit(source.name).alias("source"),
                F.lit(phase).alias("phase"),
                cost_units(F.col("n_cells"), *cost_args).alias("units"),
                (prior_units + cost_units(cumulative_cells, *cost_args)).alias(
                    "running"
                ),
            )
        )
        units_by_host[source.host(phase)] = prior_units + cost_units(
            total_cells, *cost_args
        )
    return batches.select("*", F.inline(F.array(*requests))).select(
        "source",
        "phase",
        *batches.columns,
        calls(F.col("units")).alias("cost"),
        calls(F.col("running")).alias("running_cost"),
        (F.col("running") <= HOUR_QUOTA.units).alias("within_hour"),
        (F.col("running") <= DAY_QUOTA.units).alias("within_day"),
    )


def compute_run_totals(cells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute one run's request count and cost per host, and its quota shares if run daily."""
    n_cells = F.col("n_cells")
    phases = [
        F.struct(
            F.lit(source.host(phase)).alias("host"),
            cost_units(n_cells, len(source.variables), days).alias("units"),
        )
        for source, phase, days in _get_run_phases(settings)
    ]
    units = F.sum("units")
    return (
        cells.agg(F.count("*").alias("n_cells"))
        .select("n_cells", F.inline(F.array(*phases)))
        .groupBy("host", "n_cells")
        .agg(
            F.sum(F.ceil(n_cells / settings.cells_per_request)).alias("n_requests"),
            calls(units).alias("cost"),
            (units / HOUR_QUOTA.units).alias("hour_share"),
            (units / DAY_QUOTA.units).alias("day_share"),
            (units * _RUNS_PER_MONTH / MONTH_QUOTA.units).alias("month_share"),
        )
    )


def _get_run_phases(settings: Settings) -> list[tuple[Source, str, int]]:
    """Return a run's phases in fetch order, as (source, data type, number of days) tuples."""
    return [
        (
            source,
            phase,
            settings.trailing_days if phase == HISTORICAL else source.forecast_days,
        )
        for phase in DATA_TYPES
        for source in settings.sources
    ]


def plan_gap_requests(
    gaps: DataFrame, batch_size: int = CELLS_PER_REQUEST
) -> DataFrame:
    """Convert the gaps for each `source` and cell into request batches covering whole local days.

    A cell's gaps on the same or adjacent days are merged into one window. Cells with the same
    window are batched together; each gets a `batch_no` within the window and an `ordinal`.
    """
    cell_window = Window.partitionBy("source", "cell_id").orderBy("gap_start")
    first_day = local_day("gap_start")
    last_day = local_day("gap_end")
    is_contiguous = F.datediff(first_day, F.lag(last_day).over(cell_window)) <= 1
    window_keys = ["source", "window_start", "window_end"]
    merged_gaps = (
        gaps.withColumn("opens", F.when(is_contiguous, None).otherwise(first_day))
        .withColumn("window_start", F.max("opens").over(cell_window))
        .groupBy("source", "cell_id", "window_start")
        .agg(F.max(last_day).alias("window_end"))
    )
    ranked = with_running_total(
        merged_gaps, [*window_keys, "cell_id"], F.lit(1), "rank"
    )
    first_ranks = ranked.groupBy(*window_keys).agg(F.min("rank").alias("first_rank"))
    return join_dimension(ranked, first_ranks, window_keys).selectExpr(
        *window_keys, *_batch_position_exprs("rank - first_rank", batch_size), "cell_id"
    )


def with_cost(
    requests: DataFrame, request_cells: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Add each sent request's `host` and its cost in `units`. The requests may be a stream."""
    batch_sizes = request_cells.groupBy("batch_id").agg(F.count("*").alias("n_cells"))
    days = inclusive_days("window_start", "window_end")
    units = cost_units(F.coalesce("n_cells", F.lit(0)), variable_count(sources), days)
    return requests.join(batch_sizes, "batch_id", "left").select(
        *requests.columns, serving_host(sources), units.alias("units")
    )


def compute_rolling_usage(
    requests: DataFrame, request_cells: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Compute the host's rolling minute, hour and day cost per request and flag exceeded quotas.

    There are only three hosts, so a window partitioned by host would run in three tasks. Instead,
    each rolling sum is the running total at the send time minus its value one period earlier.
    """
    request_costs = with_cost(requests, request_cells, sources)
    units_by_time = request_costs.groupBy("host", "sent_at").agg(
        F.sum("units").alias("units")
    )
    lookbacks = F.lit([0, *(quota.seconds for quota in ROLLING_QUOTAS)]).cast(
        "array<bigint>"
    )
    boundaries = units_by_time.withColumn("back", F.explode(lookbacks)).withColumn(
        "read_at", F.unix_micros("sent_at") - F.col("back") * SECOND_US
    )
    units_used = F.when(F.col("back") == 0, F.col("units")).otherwise(0)
    totals = with_running_total(boundaries, ["host", "read_at"], units_used, "total")

    def total_at(lookback_seconds: int) -> Column:
        return F.max(F.when(F.col("back") == lookback_seconds, F.col("total")))

    usage = totals.groupBy("host", "sent_at").agg(
        *[
            (total_at(0) - total_at(quota.seconds)).alias(quota.period)
            for quota in ROLLING_QUOTAS
        ]
    )
    exceeded = [
        F.when(F.col(q.period) > q.units, q.period) for q in reversed(ROLLING_QUOTAS)
    ]
    return join_dimension(
        request_costs, materialize(usage), ["host", "sent_at"]
    ).select(
        "batch_id",
        "host",
        calls(F.col("units")).alias("cost"),
        *[
            calls(F.col(quota.period)).alias(f"{quota.period}_cost")
            for quota in ROLLING_QUOTAS
        ],
        F.coalesce(*exceeded, F.lit("none")).alias("over_limit"),
    )

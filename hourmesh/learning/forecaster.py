"""Multi-day hourly weather and air quality forecasts for every grid cell.

For each variable and lead day, a ridge regression predicts the change from the latest value at the
same time of day. The predictors are the deviation of that value from the rolling mean for its hour,
of the daily mean from its rolling mean, and of the cell from its area mean.

The model's sufficient statistics are sums of products. They are partitioned by day, so an
incremental refresh reads only the days around the revised window, regardless of history length,
and both fitting and backtesting are cheap computations on the stored sums. The weights are shrunk
towards the persistence baseline to the extent that the backtest does not support them.

Runs cover small areas, so data freshness varies by cell. Each cell is forecast from its own latest
state, regardless of age, using the weights for the lead time from that state to the target.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from hourmesh.analytics.views import filter_historical
from hourmesh.functions.local_time import (
    local_day,
    local_hour,
    local_midnight,
    add_hours,
)
from hourmesh.functions.values import finite_or_null
from hourmesh.learning.ridge import Moments, fit_with_backtest
from hourmesh.schemas import FACT_KEY, struct
from hourmesh.session import materialize
from hourmesh.storage.table import Table

# Forecast variables and their valid (min, max) ranges.
LIMITS = {
    "temperature_2m": (-math.inf, math.inf),
    "relative_humidity_2m": (0, 100),
    "pressure_msl": (0, math.inf),
    "cloud_cover": (0, 100),
    "wind_speed_10m": (0, math.inf),
    "precipitation": (0, math.inf),
    "pm2_5": (0, math.inf),
    "pm10": (0, math.inf),
    "ozone": (0, math.inf),
    "nitrogen_dioxide": (0, math.inf),
}
VARIABLES = tuple(LIMITS)
MAX_LEAD_DAYS = 7
BASELINE_DAYS = 7
AREA_DEG = 0.5
# Days are assigned round-robin to this many folds, each of which is held out once.
BACKTEST_FOLDS = 32

_PREDICTORS = ("to_usual", "to_level", "to_area")
_TERMS = (*_PREDICTORS, "change")
_TERM_PAIRS = list(combinations_with_replacement(_TERMS, 2))

_SUMS_SCHEMA = struct(
    target_day=DateType(),
    variable_name=StringType(),
    lead_days=IntegerType(),
    n_cases=LongType(),
    **{f"{a}_{b}": DoubleType() for a, b in _TERM_PAIRS},
)
_MODEL_SCHEMA = struct(
    variable_name=StringType(),
    lead_days=IntegerType(),
    weights=ArrayType(DoubleType()),
    n_cases=LongType(),
    backtest_rmse=DoubleType(),
    persistence_rmse=DoubleType(),
    trust=DoubleType(),
)
_VARIABLE_STATE_SCHEMA = struct(
    local_day=DateType(), **dict.fromkeys(("value", *_PREDICTORS), DoubleType())
)
_STATES_SCHEMA = struct(
    cell_id=LongType(),
    local_hour=IntegerType(),
    **dict.fromkeys(VARIABLES, _VARIABLE_STATE_SCHEMA),
)
_FORECASTS_SCHEMA = struct(
    cell_id=LongType(),
    valid_time=TimestampType(),
    issue_day=DateType(),
    lead_days=IntegerType(),
    **dict.fromkeys(VARIABLES, FloatType()),
    n_borrowed=IntegerType(),
    age_days=IntegerType(),
)


@dataclass(frozen=True)
class GridForecaster:
    """Forecast model stored under `root`, built from two fact tables and the location dimension.

    For an incremental refresh, set `revised_from` to the first day of the run's history window.
    Otherwise the full history is read. Data after `issue_day` is ignored; it defaults to the last
    day of history.
    """

    root: str
    weather: DataFrame
    air: DataFrame
    grid_master: DataFrame
    revised_from: date | None = None
    issue_day: date | None = None
    max_lead_days: int = MAX_LEAD_DAYS

    @property
    def _spark(self) -> SparkSession:
        return self.grid_master.sparkSession

    @property
    def sums(self) -> Table:
        return Table(
            self._spark,
            f"{self.root}/sums",
            _SUMS_SCHEMA,
            partition=F.col("target_day"),
        )

    @property
    def model(self) -> Table:
        """Table of weights, backtest RMSE and persistence RMSE per variable and lead day."""
        return Table(self._spark, f"{self.root}/model", _MODEL_SCHEMA)

    @property
    def states(self) -> Table:
        """Table of each variable's latest value and predictors per cell and hour of day."""
        return Table(self._spark, f"{self.root}/states", _STATES_SCHEMA)

    @property
    def forecasts(self) -> Table:
        path = f"{self.root}/forecasts"
        return Table(self._spark, path, _FORECASTS_SCHEMA, partition=F.col("issue_day"))

    def train(self) -> None:
        """Refresh the sums and states for the revised days, then fit and save the model."""
        if self.revised_from is not None and not self.states.exists():
            return replace(self, revised_from=None).train()
        sums = _compute_daily_sums(self._origins, self.max_lead_days)
        if self.revised_from is not None:
            sums = sums.filter(F.col("target_day") >= self.revised_from)
        self.sums.write(sums)
        self.states.write(self._latest_states())
        self.model.write(self._fitted())

    def serve(self, days_ahead: int) -> DataFrame:
        """Write and return hourly forecasts per cell for `days_ahead` days after the issue day.

        `age_days` is the age, as of the issue day, of the oldest state used for a row. If there are
        no weights for the lead time, or no trained model, the forecast falls back to the latest
        value at the same time of day. Only if a cell has no such value is its forecast imputed from
        the area mean, then the country mean; `n_borrowed` counts the imputed variables.
        """
        if not 1 <= days_ahead <= self.max_lead_days:
            raise ValueError(
                f"leads are trained from 1 to {self.max_lead_days}, not {days_ahead}"
            )
        states = (
            self.states.read()
            if self.states.exists()
            else _get_latest_states(self._origins)
        )
        state_days = [F.col(f"{variable}.local_day") for variable in VARIABLES]
        issue_day = (
            self.issue_day or states.agg(F.max(F.greatest(*state_days))).first()[0]
        )
        if issue_day is None:
            return self.forecasts.read([])
        weights = {
            (fit.variable_name, fit.lead_days): [
                (fit.trust or 0) * w for w in fit.weights
            ]
            for fit in self.model.read().collect()
        }
        start, end = (
            local_midnight(issue_day + timedelta(n)) for n in (1, 1 + days_ahead)
        )
        hour_offsets = F.sequence(
            F.lit(0), F.lit((end - start) // timedelta(hours=1) - 1)
        )
        cell_forecasts = materialize(
            self._cells()
            .withColumn("hour", F.explode(hour_offsets))
            .withColumn("valid_time", add_hours(F.lit(start), F.col("hour")))
            .select("*", local_hour(), F.lit(issue_day).alias("issue_day"))
            .join(states, ["cell_id", "local_hour"], "left")
            .withColumn("lead_days", F.datediff(local_day(), "issue_day"))
            .withColumn("age_days", F.datediff("issue_day", F.least(*state_days)))
            .withColumn("predictions", _predictions(weights))
            .withColumns(
                {variable: _clip_to_limits(variable) for variable in VARIABLES}
            )
        )
        self.forecasts.write(_impute_missing_forecasts(cell_forecasts))
        return self.forecasts.read([str(issue_day)])

    def _latest_states(self) -> DataFrame:
        """Merge revised and stored states, keeping the stored state where the new one is null."""
        if self.revised_from is None:
            return _get_latest_states(self._origins)
        revised = _get_latest_states(
            self._origins.filter(F.col("local_day") >= self.revised_from)
        )
        joined = revised.alias("new").join(
            self.states.read().alias("old"), _STATES_SCHEMA.names[:2], "full"
        )
        is_deleted = " OR ".join(
            f"new.{v} IS NULL AND old.{v}.local_day >= DATE '{self.revised_from}'"
            for v in VARIABLES
        )
        if not joined.filter(is_deleted).isEmpty():
            # A revision deleted a value. The previous one may be any age, so rescan all history.
            return replace(self, revised_from=None)._latest_states()
        merge_exprs = [f"coalesce(new.{v}, old.{v}) AS {v}" for v in VARIABLES]
        return joined.selectExpr("cell_id", "local_hour", *merge_exprs)

    def _cells(self) -> DataFrame:
        area_key = (
            f"xxhash64(floor(latitude / {AREA_DEG}D), floor(longitude / {AREA_DEG}D))"
        )
        return self.grid_master.selectExpr("cell_id", f"{area_key} AS area")

    @cached_property
    def _origins(self) -> DataFrame:
        """Hourly history per cell, with each variable as a struct of its value and predictors."""

        def select_history(facts: DataFrame) -> DataFrame:
            df = filter_historical(facts)
            if self.revised_from is not None:
                lookback_start = self.revised_from - timedelta(
                    self.max_lead_days + BASELINE_DAYS
                )
                df = df.filter(F.col("valid_time") >= local_midnight(lookback_start))
            if self.issue_day is not None:
                end = local_midnight(self.issue_day + timedelta(1))
                df = df.filter(F.col("valid_time") < end)
            value_cols = [name for name in VARIABLES if name in facts.columns]
            return df.select(
                *FACT_KEY, *[finite_or_null(name).alias(name) for name in value_cols]
            )

        area_window = Window.partitionBy("area", "valid_time")
        day_window = Window.partitionBy("cell_id", "local_day")
        baseline_window = (
            "OVER (PARTITION BY cell_id, local_hour ORDER BY local_day "
            f"RANGE BETWEEN {BASELINE_DAYS - 1} PRECEDING AND CURRENT ROW)"
        )
        feature_exprs = [f"""struct({v} AS value,
                       avg({v}) {baseline_window} - {v} AS to_usual,
                       avg(day_{v}) {baseline_window} - day_{v} AS to_level,
                       area_{v} - {v} AS to_area) AS {v}""" for v in VARIABLES]
        # Predictors double the row size, so each consumer computes them after shuffling by cell.
        history = materialize(
            select_history(self.weather)
            .join(select_history(self.air), list(FACT_KEY), "full")
            .join(self._cells(), "cell_id")
            .select("*", local_day(), local_hour())
            .withColumns({f"area_{v}": F.avg(v).over(area_window) for v in VARIABLES})
        )
        return (
            history.repartition("cell_id")
            .withColumns({f"day_{v}": F.avg(v).over(day_window) for v in VARIABLES})
            .selectExpr("cell_id", "local_day", "local_hour", *feature_exprs)
        )

    def _fitted(self) -> DataFrame:
        """Fit each variable and lead day, collecting only a small, bounded set of per-fold sums."""
        sums = self.sums.read()
        if self.issue_day is not None:
            sums = sums.filter(F.col("target_day") <= self.issue_day)
        fold_totals = (
            sums.groupBy(
                "variable_name", "lead_days", F.unix_date("target_day") % BACKTEST_FOLDS
            )
            .sum("n_cases", *[f"{a}_{b}" for a, b in _TERM_PAIRS])
            .collect()
        )
        folds_by_model = defaultdict(list)
        for variable, lead, _, n_cases, *products in sorted(fold_totals):
            folds_by_model[variable, lead].append(
                Moments.from_triangle(n_cases, products)
            )
        fits = [
            (*key, *fit_with_backtest(folds)) for key, folds in folds_by_model.items()
        ]
        return self._spark.createDataFrame(fits, _MODEL_SCHEMA).coalesce(1)


def _get_latest_states(origins: DataFrame) -> DataFrame:
    latest_state_sql = (
        "max(if({0}.value IS NULL, NULL, struct(local_day, {0}.*))) AS {0}"
    )
    agg_exprs = [F.expr(latest_state_sql.format(variable)) for variable in VARIABLES]
    return origins.groupBy("cell_id", "local_hour").agg(*agg_exprs)


def _compute_daily_sums(origins: DataFrame, max_lead_days: int) -> DataFrame:
    """Compute the sums of products per target day, variable and lead day.

    Each forecast origin is paired with the same hour on later days using window `lead` calls.
    """
    hour_window = Window.partitionBy("cell_id", "local_hour").orderBy("local_day")
    outcome = F.struct(
        "local_day", F.array(*[f"{v}.value" for v in VARIABLES]).alias("values")
    )
    targets = [
        F.lead("outcome", n).over(hour_window) for n in range(1, max_lead_days + 1)
    ]
    samples = (
        origins.withColumn("outcome", outcome)
        .select(
            "local_day",
            F.array(*VARIABLES).alias("states"),
            F.array(*targets).alias("later"),
        )
        .select("local_day", "states", F.explode("later").alias("target"))
        .withColumn("lead_days", F.datediff("target.local_day", "local_day"))
        .filter(F.col("lead_days").between(1, max_lead_days))
        .select("target", "lead_days", F.posexplode("states"))
        .selectExpr("*", "col.*", "target.values[pos] - col.value AS change")
        .filter("change IS NOT NULL")
    )
    return samples.groupBy(
        F.col("target.local_day").alias("target_day"), "lead_days", "pos"
    ).agg(
        F.lit(list(VARIABLES))[F.col("pos")].alias("variable_name"),
        F.count("*").alias("n_cases"),
        *[F.expr(f"sum({a} * {b}) AS {a}_{b}") for a, b in _TERM_PAIRS],
    )


def _predictions(weights: Mapping[tuple[str, int], list[float]]) -> Column:
    """Forecast each variable from its latest state, using persistence for leads without weights."""
    leads = range(max((lead for _, lead in weights), default=0) + 1)
    weight_table = [
        [weights.get((variable, lead)) for lead in leads] for variable in VARIABLES
    ]
    all_weights = F.from_json(
        F.lit(json.dumps(weight_table)), "array<array<array<double>>>"
    )

    def predict(state: Column, variable_idx: Column) -> Column:
        lead = F.col("lead_days") + F.datediff("issue_day", state["local_day"])
        lead_weights = F.get(all_weights[variable_idx], lead)
        change = sum(
            lead_weights[i] * state[name] for i, name in enumerate(_PREDICTORS)
        )
        return state["value"] + F.coalesce(change, F.lit(0.0))

    return F.transform(F.array(*VARIABLES), predict)


def _clip_to_limits(variable: str) -> Column:
    value, (low, high) = (
        F.col("predictions")[VARIABLES.index(variable)],
        LIMITS[variable],
    )
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _impute_missing_forecasts(df: DataFrame) -> DataFrame:
    """Fill null forecasts with the hourly area mean, falling back to the hourly country mean."""
    area_window = Window.partitionBy("area", "valid_time")
    country_means = df.groupBy("valid_time").agg(
        *[F.avg(v).alias(f"country_{v}") for v in VARIABLES]
    )
    # Safe to broadcast: the country means have one row per forecast hour, regardless of grid size.
    return (
        df.withColumn("n_borrowed", sum(F.isnull(v).cast("int") for v in VARIABLES))
        .withColumns({v: F.coalesce(v, F.avg(v).over(area_window)) for v in VARIABLES})
        .join(F.broadcast(country_means), "valid_time")
        .withColumns({v: F.coalesce(v, f"country_{v}") for v in VARIABLES})
    )

"""Request cost calculations for the providers' API quotas.

A cell costs one weighted call for up to 14 variables and 14 days, and proportionally more beyond
either limit. Costs are summed and compared as integer *units* of 1/196 call, so rounding error
cannot push a total that exactly meets a quota over the limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourmesh.config import DATA_TYPES, SOURCES, Source

BASE_VARIABLES = 14
BASE_DAYS = 14
UNITS_PER_CALL = BASE_VARIABLES * BASE_DAYS


class Quota(NamedTuple):
    period: str
    seconds: int
    calls: int

    @property
    def units(self) -> int:
        return self.calls * UNITS_PER_CALL


# Per-host rate limits, in weighted calls per period.
MINUTE_QUOTA = Quota("minute", 60, 600)
HOUR_QUOTA = Quota("hour", 3_600, 5_000)
DAY_QUOTA = Quota("day", 86_400, 10_000)
MONTH_QUOTA = Quota("month", 30 * 86_400, 300_000)


def cost_units(
    n_cells: Column, n_variables: Column | int, n_days: Column | int
) -> Column:
    """Return the exact cost, in units, of fetching a given number of cells, variables and days."""
    charged_variables = F.greatest(F.lit(n_variables), F.lit(BASE_VARIABLES))
    return (
        n_cells.cast("bigint")
        * charged_variables
        * F.greatest(F.lit(n_days), F.lit(BASE_DAYS))
    )


def calls(units: Column) -> Column:
    """Convert cost units to weighted calls."""
    return units / UNITS_PER_CALL


def variable_count(sources: Sequence[Source] = SOURCES) -> Column:
    """Return the number of variables requested for the row's `source`."""
    return F.coalesce(
        *[F.when(F.col("source") == s.name, len(s.variables)) for s in sources]
    )


def serving_host(sources: Sequence[Source] = SOURCES) -> Column:
    """Return the host that serves the row's `source` and `data_type`."""
    host_cases = [
        F.when(
            (F.col("source") == source.name) & (F.col("data_type") == data_type),
            source.host(data_type),
        )
        for source in sources
        for data_type in DATA_TYPES
    ]
    return F.coalesce(*host_cases).alias("host")

"""Next-fit bin packing of each region's batches into days with a limited quota.

A batch's day depends on all preceding batches, and orders may be heavily skewed towards one
region. The sorted orders are therefore range-partitioned and packed in parallel:

1. Each partition computes its end position for every possible start position. There are few
   cases, because the result depends only on which batch first overflows the starting day.
2. The driver chains these per-partition summaries to find each partition's actual start position.
3. Each partition packs its orders from that position.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import LongType, StructType

from hourmesh.operators.ordering import range_partition
from hourmesh.schemas import struct

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_CACHED_DAYS = 1_000_000
_SUMMARY_SCHEMA = """
    slice_no int, last_region string, total bigint,
    cases array<struct<overflows_at: bigint, days: bigint, used: bigint>>
"""


class QuotaPosition(NamedTuple):
    """A day in a region's schedule and the quota units used on that day."""

    day: int = 1
    used: int = 0


def advance_position(
    position: QuotaPosition, count: int, units: int, quota: int
) -> QuotaPosition:
    """Return the position after `count` equal batches. A batch over the quota gets its own day."""
    per_day = max(quota // units, 1)
    free_slots = (
        per_day if position.used == 0 else max(quota - position.used, 0) // units
    )
    if count <= free_slots:
        return QuotaPosition(position.day, position.used + count * units)
    full_days, remainder = divmod(count - free_slots - 1, per_day)
    return QuotaPosition(position.day + full_days + 1, (remainder + 1) * units)


def pack_into_days(orders: DataFrame, quota: int) -> DataFrame:
    """Add `first_day` and `last_day` to each order, packing by `order_id` within `region_name`.

    An order has `n_batches` batches costing `batch_units` each, except the last (`last_units`).
    """
    partitioned = range_partition(orders, ["region_name", "order_id"])
    summaries = partitioned.mapInPandas(
        lambda pdfs: _summarise_partition(pdfs, quota), _SUMMARY_SCHEMA
    ).collect()
    start_positions = _compute_start_positions(summaries, quota)
    schema = StructType(
        [*partitioned.schema, *struct(first_day=LongType(), last_day=LongType())]
    )
    return partitioned.mapInPandas(
        lambda pdfs: _pack_partition(pdfs, start_positions, quota), schema
    ).drop("slice_no")


def _get_batch_runs(order) -> list[tuple[int, int]]:
    """Return an order's batches, run-length encoded as (count, units) pairs."""
    full_batches = (
        [(order.n_batches - 1, order.batch_units)] if order.n_batches > 1 else []
    )
    return [*full_batches, (1, order.last_units)]


class _BatchSequence:
    """A sequence of batches, each identified by its start offset in cumulative units."""

    def __init__(self, runs: list[tuple[int, int]], quota: int) -> None:
        self._units = [units for _, units in runs]
        self._quota = quota
        self._run_starts = list(
            accumulate((count * units for count, units in runs), initial=0)
        )
        self.total = self._run_starts[-1]
        self._ends: dict[int, QuotaPosition] = {}

    def cases(self, may_start_mid_day: bool) -> list[dict[str, int]]:
        """Return the end position for each batch that could be the first to start a new day.

        Only batches that start within one day's quota can be the first to overflow.
        """
        cases, offset = [], 0
        while offset < self.total and offset <= self._quota * may_start_mid_day:
            days, used = self._end_from(offset)
            offset += self._units[bisect_right(self._run_starts, offset) - 1]
            cases.append({"overflows_at": offset, "days": days, "used": used})
        return cases

    def _end_from(self, offset: int) -> QuotaPosition:
        """Return the end position if a day starts at `offset`, memoizing results across cases."""
        steps = []
        while offset not in self._ends:
            next_offset, days = self._next_opening(offset)
            if next_offset == self.total:
                self._ends[offset] = QuotaPosition(1, self.total - offset)
            else:
                steps.append((offset, days))
                offset = next_offset
        end = self._ends[offset]
        if len(self._ends) > _MAX_CACHED_DAYS:
            self._ends.clear()
        for offset, days in reversed(steps):
            end = self._ends[offset] = QuotaPosition(end.day + days, end.used)
        return end

    def _next_opening(self, offset: int) -> tuple[int, int]:
        """Return a later day's start offset and the days elapsed, skipping over identical days."""
        run_index = bisect_right(self._run_starts, offset) - 1
        units = self._units[run_index]
        units_per_day = max(self._quota // units, 1) * units
        if days := (self._run_starts[run_index + 1] - offset - 1) // units_per_day:
            return offset + days * units_per_day, days
        max_offset = offset + max(self._quota, units)
        if max_offset >= self.total:
            return self.total, 1
        run_index = bisect_right(self._run_starts, max_offset) - 1
        return (
            max_offset
            - (max_offset - self._run_starts[run_index]) % self._units[run_index],
            1,
        )


def _summarise_partition(
    pdfs: Iterable[pd.DataFrame], quota: int
) -> Iterator[pd.DataFrame]:
    """Summarise a partition's last region, the only one that can extend into the next partition."""
    last_order, runs, is_first_region = None, [], True
    for order in (row for pdf in pdfs for row in pdf.itertuples()):
        if last_order is not None and order.region_name != last_order.region_name:
            runs, is_first_region = [], False
        last_order = order
        runs += _get_batch_runs(order)
    if last_order is not None:
        batches = _BatchSequence(runs, quota)
        summary = (
            last_order.slice_no,
            last_order.region_name,
            batches.total,
            batches.cases(is_first_region),
        )
        yield pd.DataFrame([summary])


def _compute_start_positions(
    summaries: list[Row], quota: int
) -> dict[int, tuple[str | None, QuotaPosition]]:
    """Map each partition to the region and position at which the previous partition ended."""
    start_positions, region, position = {}, None, QuotaPosition()
    for summary in sorted(summaries, key=lambda row: row.slice_no):
        start_positions[summary.slice_no] = (region, position)
        if summary.last_region != region:
            region = summary.last_region
            case = min(summary.cases)
            position = QuotaPosition(case.days, case.used)
        elif position.used + summary.total <= quota:
            position = QuotaPosition(position.day, position.used + summary.total)
        else:
            case = min(
                c for c in summary.cases if position.used + c.overflows_at > quota
            )
            position = QuotaPosition(position.day + case.days, case.used)
    return start_positions


def _pack_partition(
    pdfs: Iterable[pd.DataFrame],
    start_positions: dict[int, tuple[str | None, QuotaPosition]],
    quota: int,
) -> Iterator[pd.DataFrame]:
    region = position = None
    for pdf in pdfs:
        first_days, last_days = [], []
        for order in pdf.itertuples():
            if position is None:
                region, position = start_positions[order.slice_no]
            if order.region_name != region:
                region = order.region_name
                position = QuotaPosition()
            runs = _get_batch_runs(order)
            first_days.append(advance_position(position, 1, runs[0][1], quota).day)
            for count, units in runs:
                position = advance_position(position, count, units, quota)
            last_days.append(position.day)
        yield pdf.assign(first_day=first_days, last_day=last_days)

"""Range partitioning of large partitions into zones, which are ranges of an integer key.

Cell IDs are sequential along the mesh, so an ID range covers a geographic band and a run over one
area affects only a few zones. Each part of a table is named `<partition>~<low>~<high>`.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourmesh.operators.ordering import range_index

_UNBOUNDED_LIMITS = {"min": -math.inf, "max": math.inf}


class Part(NamedTuple):
    """The half-open key range [`low`, `high`) within a partition."""

    partition: str
    low: float = -math.inf
    high: float = math.inf

    @classmethod
    def named(cls, name: str) -> Part:
        """Parse a part name. A name without bounds covers the whole partition."""
        partition, *bounds = name.split("~")
        return cls(
            partition, *(_UNBOUNDED_LIMITS.get(bound) or int(bound) for bound in bounds)
        )


def part_name(partition: Column, key: Column, boundaries: Sequence[int]) -> Column:
    """Return each row's part name. Each of the `boundaries` is a zone's inclusive lower bound."""
    zone_suffixes = ", ".join(
        f"'~{low}~{high}'" for low, high in pairwise(["min", *boundaries, "max"])
    )
    return F.concat(
        partition,
        F.expr(f"array({zone_suffixes})")[range_index(key, [-(2**63), *boundaries])],
    )


def find_overlapping_parts(
    stored_parts: Iterable[str], requested_parts: Collection[str] | None
) -> list[str]:
    """Return the names of stored parts that overlap `requested_parts`, or all if it is None."""
    if requested_parts is None:
        return list(stored_parts)
    by_partition = defaultdict(list)
    for part in map(Part.named, requested_parts):
        by_partition[part.partition].append(part)

    def overlaps_requested(stored: Part) -> bool:
        return any(
            stored.low < p.high and p.low < stored.high
            for p in by_partition[stored.partition]
        )

    return [name for name in stored_parts if overlaps_requested(Part.named(name))]

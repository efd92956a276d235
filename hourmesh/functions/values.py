"""Helpers for null and non-finite values. Note that Spark sorts NaN above every number."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Cast finite values to double and replace all others with null."""
    return F.when(is_finite(value), as_column(value).cast("double"))


def finite_sum(value: Column | str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(value)), F.lit(0.0))


def nan_as_null(name: str) -> Column:
    """Replace NaN with null, preserving the column's name, type and infinite values."""
    return F.nanvl(name, F.lit(None)).alias(name)

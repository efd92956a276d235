"""Task count estimation for sorts.

Spark sizes tasks by compressed bytes, but hourly rows take about fifty times their Parquet size in
memory. These estimates use the in-memory size instead.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TASK_BYTES_KEY = "spark.hourmesh.taskBytes"
PLAIN_SHUFFLE_BYTES_KEY = "spark.hourmesh.plainShuffleBytes"
# Factor by which a task may exceed its target size to keep shuffle writers from buffering rows.
_MAX_TASK_SIZE_FACTOR = 3


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target in-memory size of the data sorted by one task."""
    return int(spark.conf.get(TASK_BYTES_KEY, str(256 << 20)))


def get_plain_shuffle_bytes(spark: SparkSession) -> int:
    """Return the in-memory size up to which wide rows use a regular shuffle rather than blocks."""
    return int(spark.conf.get(PLAIN_SHUFFLE_BYTES_KEY, str(64 << 20)))


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the tasks needed to sort `size_bytes`, as a multiple of the core count if possible."""
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * max(
        math.ceil(size_bytes / get_task_bytes(spark) / num_cores), 1
    )
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        min(num_tasks, bypass_threshold), math.ceil(num_tasks / _MAX_TASK_SIZE_FACTOR)
    )

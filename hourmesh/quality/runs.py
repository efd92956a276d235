"""Operational checks on the run log and failed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.functions.classes import MAX_ERROR_LENGTH, failure_class
from hourmesh.functions.local_time import SECOND_US, local_day

_LOAD_KEY = ["insertion_id", "source", "phase"]


def get_latest_entries(run_log: DataFrame, limit: int) -> DataFrame:
    return run_log.orderBy(F.desc("run_id")).limit(limit)


def summarise_daily_health(run_log: DataFrame) -> DataFrame:
    """Summarise statuses, rows, max duration and last error per local day, source and phase.

    Entries that differ only in `run_id` are deduplicated.
    """
    dedup_columns = [name for name in run_log.columns if name != "run_id"]
    entries = run_log.groupBy(*dedup_columns).agg(F.max("run_id").alias("run_id"))
    is_success = F.col("status") == "success"
    rows_written = F.sum(F.when(is_success, F.col("rows_written")))
    duration_us = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return entries.groupBy(local_day("started_at"), "source", "phase").agg(
        F.count("*").alias("n_entries"),
        F.count_if(is_success).alias("n_success"),
        F.count_if(F.col("status") == "skipped").alias("n_skipped"),
        F.coalesce(rows_written, F.lit(0)).alias("rows_written"),
        (F.max(duration_us) / SECOND_US).alias("max_seconds"),
        F.expr("max_by(error, run_id) FILTER (WHERE error IS NOT NULL)").alias(
            "last_error"
        ),
    )


def reconcile(run_log: DataFrame, loads: DataFrame) -> DataFrame:
    """Compare logged and actual row counts per insertion id, source and phase.

    `loads` must include a `source` column. The verdict is 'match', 'unlogged', 'no_rows'
    or 'differs'.
    """
    actual_counts = (
        loads.withColumnRenamed("data_type", "phase")
        .dropna(subset="insertion_id")
        .groupBy(*_LOAD_KEY)
        .agg(F.count_distinct("cell_id", "valid_time").alias("found_rows"))
    )
    logged_counts = (
        run_log.filter("status = 'success' AND insertion_id IS NOT NULL")
        .groupBy(*_LOAD_KEY)
        .agg(
            F.max_by("rows_written", "run_id").alias("logged_rows"),
            F.lit(True).alias("logged"),
        )
    )
    verdict = (
        F.when(F.isnull("logged"), "unlogged")
        .when(F.col("found_rows") == F.col("logged_rows"), "match")
        .when(F.col("found_rows") == 0, "no_rows")
        .otherwise("differs")
    )
    return (
        actual_counts.join(logged_counts, _LOAD_KEY, "full")
        .fillna(0, ["found_rows"])
        .select(*_LOAD_KEY, "found_rows", "logged_rows", verdict.alias("verdict"))
    )


def classify_failures(requests: DataFrame) -> DataFrame:
    """Count failed attempts and recovered requests per source, failure class and message."""
    attempt_errors = F.concat(F.coalesce("retry_errors", F.array()), F.array("error"))
    failure_key = ["source", "failure_class", "message"]
    per_request = (
        requests.withColumn("attempt", F.explode(F.array_compact(attempt_errors)))
        .select(
            "source",
            failure_class(F.col("attempt")).alias("failure_class"),
            F.substring("attempt", 1, MAX_ERROR_LENGTH).alias("message"),
            "batch_id",
            "sent_at",
            F.isnull("error").alias("recovered"),
        )
        .groupBy(*failure_key, "batch_id", "sent_at", "recovered")
        .count()
    )
    return per_request.groupBy(*failure_key).agg(
        F.sum("count").alias("n_attempts"),
        F.count("*").alias("n_requests"),
        F.count_if("recovered").alias("n_recovered"),
        F.max("sent_at").alias("last_sent_at"),
    )

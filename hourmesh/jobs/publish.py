"""Publish the dimension table and incoming loads to a relational database."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmesh.config import DEFAULTS, Settings, Source
from hourmesh.operators.joins import join_dimension
from hourmesh.quality.rules import load_verdicts, store_rules
from hourmesh.schemas import FACT_KEY
from hourmesh.session import materialize, is_local_mode, new_scratch_path
from hourmesh.sources.tables import Tables
from hourmesh.storage.database import Database

_DATABASE_CONF_PREFIX = "spark.hourmesh.database"


def get_configured_database(spark: SparkSession, url: str | None = None) -> Database:
    """Return the database at `url`, defaulting to `spark.hourmesh.database.url`.

    Credentials come from the `.user` and `.password` keys under the same prefix. In local mode
    with no URL, this falls back to a new embedded Derby database. That database is visible only to
    the process that created it, so it is only suitable for test runs.
    """
    url = url or spark.conf.get(f"{_DATABASE_CONF_PREFIX}.url", None)
    if url is not None:
        credentials = {
            key: spark.conf.get(f"{_DATABASE_CONF_PREFIX}.{key}", None)
            for key in ("user", "password")
        }
        return Database(
            spark, url, {key: value for key, value in credentials.items() if value}
        )
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {_DATABASE_CONF_PREFIX}.url to a database that all executors can reach"
        )
    return create_embedded_database(
        spark, urlparse(new_scratch_path(spark, "database")).path
    )


def create_embedded_database(spark: SparkSession, path: str) -> Database:
    """Create a Derby database embedded in the driver JVM and stored at a local path."""
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{path}.log")
    return Database(spark, f"jdbc:derby:{path};create=true")


def publish_loads(
    database: Database, tables: Tables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the dimension, then all loads that pass validation, and return a per-load report.

    The database would reject invalid loads one failed transaction at a time, so Spark identifies
    them and their rule violations up front and filters them out. They are retried on the next
    call. `infinities_nulled` counts values stored as null by a database without infinity support.
    """
    database.create_tables(settings.sources)
    grid_master_df = tables.grid_master()
    database.upsert_dimension(grid_master_df)

    def publish_source(source: Source) -> DataFrame:
        loads_df = tables.loads(source)
        validation_df = materialize(
            load_verdicts(loads_df, store_rules(source), grid_master_df)
        )
        rejected_df = validation_df.filter("NOT accepted").select("load_id")
        accepted_df = join_dimension(loads_df, rejected_df, ["load_id"], "left_anti")
        database.upsert_loads(source, accepted_df)
        coercion_candidates_df = accepted_df.filter(
            F.lit(not database.dialect.holds_infinity)
        )
        return validation_df.join(
            _count_infinities(coercion_candidates_df), "load_id", "left"
        )

    validation_df = tables.per_source(publish_source, settings.sources)
    applied_loads_df = database.applied_loads().toDF(
        "source", "load_id", "rows_committed"
    )
    count_columns = ["rows_committed", "infinities_nulled"]
    return (
        validation_df.join(applied_loads_df, ["source", "load_id"], "left")
        .withColumn(
            "status", F.expr("if(rows_committed IS NULL, 'rejected', 'committed')")
        )
        .fillna(0, count_columns)
        .select("source", "load_id", "status", "n_rows", *count_columns, "broken_rules")
    )


def _count_infinities(loads_df: DataFrame) -> DataFrame:
    float_columns = [name for name, dtype in loads_df.dtypes if dtype == "float"]
    inf_count = F.expr(
        " + ".join(f"int(abs({name}) <=> float('inf'))" for name in float_columns)
    )
    counts_df = (
        loads_df.select("load_id", *FACT_KEY, inf_count.alias("n"))
        .filter("n > 0")
        .distinct()
    )
    return counts_df.groupBy("load_id").agg(F.sum("n").alias("infinities_nulled"))

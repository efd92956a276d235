"""Cost estimates, pending batches and daily schedules for weather backfill orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmesh.config import CELLS_PER_REQUEST, WEATHER
from hourmesh.functions.cost import DAY_QUOTA, calls, cost_units
from hourmesh.functions.local_time import inclusive_days
from hourmesh.operators.joins import join_dimension
from hourmesh.plans.packing import pack_into_days
from hourmesh.session import materialize

_NUM_VARIABLES = len(WEATHER.variables)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def get_valid_backfills(orders: DataFrame) -> DataFrame:
    """Filter to valid backfill orders and add `n_days` and `n_batches`."""
    return orders.filter(
        "command = 'backfill' AND start_date <= end_date AND n_cells > 0"
    ).select(
        "*",
        inclusive_days("start_date", "end_date").alias("n_days"),
        F.ceil(F.col("n_cells") / CELLS_PER_REQUEST).cast("int").alias("n_batches"),
    )


def compute_yearly_costs(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, expected rows and API call cost by region and calendar year."""
    year = F.col("calendar_year")
    days = inclusive_days(
        F.greatest("start_date", F.make_date(year, F.lit(1), F.lit(1))),
        F.least("end_date", F.make_date(year, F.lit(12), F.lit(31))),
    )
    years = F.sequence(F.year("start_date"), F.year("end_date"))
    return (
        get_valid_backfills(orders)
        .withColumn("calendar_year", F.explode(years))
        .groupBy("region_name", "calendar_year")
        .agg(
            F.count("*").alias("n_orders"),
            F.sum(F.col("n_cells").cast("bigint") * days * 24).alias("expected_rows"),
            F.sum(calls(cost_units(F.col("n_cells"), _NUM_VARIABLES, days))).alias(
                "cost"
            ),
        )
    )


def parse_manifests(output_files: DataFrame) -> DataFrame:
    """Parse each manifest into its state ('read' or 'damaged') and completed batches (`done`)."""

    def parse_done_batches(field_type: str) -> Column:
        wrapped = F.concat(F.lit('{"text":'), "file_text", F.lit("}"))
        schema = f"text struct<done_batches: {field_type}>, _corrupt_record string"
        parsed = F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
        return F.when(
            parsed["_corrupt_record"].isNull(), parsed["text"]["done_batches"]
        )

    # Spark's JSON parsers stop after the first value. To reject trailing content, require the
    # text to parse as a single value when wrapped in an array and when wrapped in an object.
    batches_json = parse_done_batches("string")
    is_readable = (
        F.expr("json_array_length(concat('[', file_text, ']')) = 1")
        & parse_done_batches("array<string>").isNotNull()
        & batches_json.rlike(r"^\[[-0-9,\s]*\]$")
    )
    done_batches = F.regexp_extract_all(batches_json, F.lit("-?[0-9]+"), 0).try_cast(
        "array<int>"
    )
    return (
        output_files.filter(F.col("file_path").endswith("/_manifest.json"))
        .select("file_path", F.when(is_readable, done_batches).alias("done"))
        .withColumn("manifest_state", F.expr("if(done IS NULL, 'damaged', 'read')"))
    )


def find_pending_batches(orders: DataFrame, output_files: DataFrame) -> DataFrame:
    """Return each order's batches not marked as done in its manifest, with their size and cost."""
    date_range = F.concat_ws("_", "start_date", "end_date")
    path = F.format_string(
        f"%s/raw/{WEATHER.name}/%s/_manifest.json", "region_name", date_range
    )
    manifests = materialize(parse_manifests(output_files))
    pending = F.expr(
        "array_except(sequence(0, n_batches - 1), coalesce(done, array()))"
    )
    batch_size = F.expr(
        f"least(n_cells - batch_no * {CELLS_PER_REQUEST}, {CELLS_PER_REQUEST})"
    )
    return (
        join_dimension(
            get_valid_backfills(orders).withColumn("file_path", path),
            manifests,
            ["file_path"],
        )
        .withColumn("batch_no", F.explode(pending))
        .select(
            "order_id",
            "batch_no",
            batch_size.alias("n_cells"),
            F.coalesce("manifest_state", F.lit("absent")).alias("manifest_state"),
            calls(cost_units(batch_size, _NUM_VARIABLES, F.col("n_days"))).alias(
                "cost"
            ),
        )
    )


def schedule_backfills(
    orders: DataFrame, daily_units: int = DAY_QUOTA.units
) -> DataFrame:
    """Schedule orders sequentially within each region and return each one's first and last day."""
    n_cells = F.col("n_cells")
    n_days = F.col("n_days")
    last_batch_size = n_cells - (F.col("n_batches") - 1) * CELLS_PER_REQUEST
    order_costs = get_valid_backfills(orders).select(
        "order_id",
        "region_name",
        "n_batches",
        calls(cost_units(n_cells, _NUM_VARIABLES, n_days)).alias("cost"),
        cost_units(F.lit(CELLS_PER_REQUEST), _NUM_VARIABLES, n_days).alias(
            "batch_units"
        ),
        cost_units(last_batch_size, _NUM_VARIABLES, n_days).alias("last_units"),
    )
    return pack_into_days(order_costs, daily_units).drop("batch_units", "last_units")

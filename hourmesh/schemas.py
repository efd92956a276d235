"""Explicit schemas. Avoiding schema inference keeps pincodes from being read as numbers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FACT_KEY = ("cell_id", "valid_time", "data_type")
RESPONSE_KEY = ("batch_id", "ordinal")
LINEAGE_COLUMNS = ("data_type", "pipeline_run_id", "insertion_id", "inserted_at")

# Variables that are categorical codes rather than measurements; stored as small integers.
CODE_VARIABLES = ("weather_code", "is_day")


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def prepend_columns(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` prepended."""
    return StructType(struct(**columns).fields + schema.fields)


def _hourly_schema(time_column: str, variable_types: dict[str, DataType]) -> StructType:
    return struct(
        cell_id=LongType(),
        src_lat=FloatType(),
        src_lon=FloatType(),
        **{time_column: TimestampType()},
        **variable_types,
        data_type=StringType(),
        pipeline_run_id=StringType(),
        insertion_id=StringType(),
        inserted_at=TimestampType(),
    )


def fact_schema(variables: Iterable[str]) -> StructType:
    """Return the fact store schema for the given variables."""
    dtypes = {
        name: ShortType() if name in CODE_VARIABLES else FloatType()
        for name in variables
    }
    return _hourly_schema("valid_time", dtypes)


def csv_schema(variables: Iterable[str]) -> StructType:
    """Return the CSV output schema: raw values, with the hourly timestamp named `time`."""
    return _hourly_schema("time", dict.fromkeys(variables, FloatType()))


def load_schema(variables: Iterable[str]) -> StructType:
    """Return the load schema: raw values, lineage columns and a `load_id` in arrival order."""
    base_schema = _hourly_schema("valid_time", dict.fromkeys(variables, FloatType()))
    return prepend_columns(base_schema, load_id=LongType())


GRID_MASTER_SCHEMA = struct(
    cell_id=LongType(),
    latitude=FloatType(),
    longitude=FloatType(),
    resolution_deg=FloatType(),
    in_country=BooleanType(),
    state=StringType(),
    district=StringType(),
    pincode=StringType(),
)
RUN_LOG_SCHEMA = struct(
    run_id=LongType(),
    insertion_id=StringType(),
    command=StringType(),
    source=StringType(),
    phase=StringType(),
    window_start=DateType(),
    window_end=DateType(),
    rows_written=LongType(),
    status=StringType(),
    error=StringType(),
    started_at=TimestampType(),
    finished_at=TimestampType(),
)
FETCH_REQUESTS_SCHEMA = struct(
    batch_id=LongType(),
    source=StringType(),
    data_type=StringType(),
    window_start=DateType(),
    window_end=DateType(),
    sent_at=TimestampType(),
    retry_errors=ArrayType(StringType()),
    error=StringType(),
)
REQUEST_CELLS_SCHEMA = struct(
    batch_id=LongType(),
    ordinal=IntegerType(),
    cell_id=LongType(),
    lat=DoubleType(),
    lon=DoubleType(),
)
FETCH_RESPONSES_SCHEMA = struct(
    batch_id=LongType(),
    ordinal=IntegerType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    time_start=LongType(),
    time_end=LongType(),
    interval_s=IntegerType(),
    variables=ArrayType(ArrayType(FloatType())),
)
ADMIN_AREAS_SCHEMA = struct(
    area_id=LongType(),
    name_1=StringType(),
    name_2=StringType(),
    polygons=ArrayType(
        ArrayType(ArrayType(struct(lon=DoubleType(), lat=DoubleType())))
    ),
)
POSTAL_LINES_SCHEMA = struct(line_id=LongType(), line_text=StringType())
# The fields of a line in the postal dump, in order.
POSTAL_FIELDS_SCHEMA = struct(
    country=StringType(),
    pincode=StringType(),
    place=StringType(),
    state=StringType(),
    state_code=StringType(),
    district=StringType(),
    admin2_code=StringType(),
    admin3=StringType(),
    admin3_code=StringType(),
    lat=DoubleType(),
    lon=DoubleType(),
    accuracy=StringType(),
)
JOB_ORDERS_SCHEMA = struct(
    order_id=LongType(),
    command=StringType(),
    region_name=StringType(),
    n_cells=IntegerType(),
    run_date=DateType(),
    start_date=DateType(),
    end_date=DateType(),
    sources=ArrayType(StringType()),
    chunk_months=IntegerType(),
    skip_existing=BooleanType(),
    weather_days=IntegerType(),
    air_days=IntegerType(),
)
OUTPUT_FILES_SCHEMA = struct(
    file_path=StringType(),
    size_bytes=LongType(),
    modified_at=TimestampType(),
    file_text=StringType(),
)

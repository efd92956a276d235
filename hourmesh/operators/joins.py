"""Skew-safe dimension joins for tables where a single key may account for much of the data."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from hourmesh.session import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
_BINS_PER_PARTITION = 32

# A DataFrame's input files are fixed at creation, so its size can be cached across loads.
_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Check whether `size_bytes` fits the broadcast limit. False if broadcasts are disabled."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return size_bytes <= BROADCAST_BYTES and not is_disabled


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Join `rows` to a dimension table, avoiding skew from hot keys.

    The dimension is measured and broadcast if it is small, so `rows` is not shuffled. A larger one
    uses a shuffle join with salted hot keys. It is read more than once, so materialize it if it is
    expensive. `how` may be inner, left, left_semi or left_anti, and matches must also satisfy the
    SQL `condition`. The dimension's non-key columns follow the columns of `rows`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if dimension not in _size_cache:
        _size_cache[dimension] = measure_size_bytes(dimension)
    if fits_broadcast(rows.sparkSession, _size_cache[dimension]):
        return _join(rows, F.broadcast(dimension), on, how, condition)
    rows, dimension = _salt_join_keys(rows, dimension, on)
    # Without the hint, Spark plans by file size, which may be a thousandth of the in-memory size.
    return _join(rows, dimension.hint("merge"), [*on, "_salt"], how, condition).drop(
        "_salt"
    )


def _join(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], how: str, condition: str
) -> DataFrame:
    key_aliases = {name: f"_their_{name}" for name in on}
    join_condition = " AND ".join(
        [*(f"{name} = {key_aliases[name]}" for name in on), f"({condition})"]
    )
    joined_df = rows.join(
        dimension.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def measure_size_bytes(table: DataFrame) -> int:
    """Compute the total in-memory size of the rows in bytes."""
    return table.select(F.sum(row_size_bytes(table))).first()[0] or 0


def row_size_bytes(table: DataFrame) -> Column:
    """Build an expression for each row's in-memory size, without reading fixed-width columns."""
    sizes = (
        _value_size_bytes(table[f"`{field.name}`"], field.dataType)
        for field in table.schema
    )
    return F.lit(8 + sum(sizes))


def _value_size_bytes(value: Column, kind: DataType) -> Column | int:
    """Return a value's in-memory size: an 8-byte slot plus any variable-length data."""
    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = F.lit(
                sum(
                    _value_size_bytes(value[field.name], field.dataType)
                    for field in kind
                )
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            payload_bytes = _value_size_bytes(
                F.map_entries(value), ArrayType(entry_type)
            )
        case ArrayType(elementType=NumericType()):
            payload_bytes = 8 * F.array_size(value).cast("bigint")
        case ArrayType(elementType=element_type):
            payload_bytes = F.aggregate(
                value,
                F.expr("0L"),
                lambda acc, x: acc + _value_size_bytes(x, element_type),
            )
        case _:
            return 8
    return 8 + F.coalesce(payload_bytes, F.expr("0L"))


def _salt_join_keys(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> list[DataFrame]:
    """Add a `_salt` column to both sides that splits hot keys into partition-sized groups.

    Rows are counted in a fixed number of hash bins, not per key, so the count table does not grow
    with the data. A bin larger than the average partition is salted as a whole, which replicates
    only the few other keys in it. There are fewer hot bins than partitions, bounding the broadcast.

    The salt is derived from a row's input partition id. Unlike a random salt, it is stable across
    task retries, and unlike a hash, it also distributes identical rows.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_bin = F.pmod(
        F.xxhash64(*on), F.lit(_BINS_PER_PARTITION * num_partitions)
    ).alias("_bin")
    bin_counts_df = materialize(rows.groupBy(key_bin).count())
    rows_per_partition = max(
        (bin_counts_df.agg(F.sum("count")).first()[0] or 0) / num_partitions, 1
    )
    hot_bins_df = bin_counts_df.filter(F.col("count") > rows_per_partition).select(
        "_bin", F.ceil(F.col("count") / rows_per_partition).alias("_salts")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.select("*", key_bin).join(F.broadcast(hot_bins_df), "_bin", "left")

    salt_count_expr = "coalesce(_salts, 1)"
    key_casts = {name: F.col(name).cast(dict(rows.dtypes)[name]) for name in on}
    left_df = with_salt_count(rows).selectExpr(
        *rows.columns, f"spark_partition_id() % {salt_count_expr} AS _salt"
    )
    right_df = with_salt_count(dimension.withColumns(key_casts)).selectExpr(
        *dimension.columns, f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return [left_df, right_df]

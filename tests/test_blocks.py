"""Tests for large merges, which shuffle rows as compressed blocks."""

from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hourmesh import schemas
from hourmesh.config import SOURCES
from hourmesh.jobs import queries as jobs
from hourmesh.operators import blocks, merge
from hourmesh.operators.blocks import Descending
from tests.builders import cell, fact, loads, save, values

CELLS, HOURS = 400, 24
NUM_KEYS = CELLS * HOURS


@pytest.fixture
def small_blocks(spark):
    """Lower the size threshold so that a few thousand rows trigger the block shuffle."""
    spark.conf.set("spark.hourmesh.plainShuffleBytes", "100000")
    yield
    spark.conf.unset("spark.hourmesh.plainShuffleBytes")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Return an input directory with two loads of the same keys per source, all variables set."""
    path = tmp_path_factory.mktemp("in")
    for source in SOURCES:
        df = spark.range(0, 2 * NUM_KEYS, 1, 1).selectExpr(
            f"1 + id DIV {NUM_KEYS} AS load_id",
            f"id % {NUM_KEYS} DIV {HOURS} AS cell_id",
            f"timestamp_seconds(id % {HOURS} * 3600) AS valid_time",
            *(
                f"float(pmod(hash(id, '{name}'), 2) / 10) AS {name}"
                for name in source.variables
            ),
        )
        defaults_df = loads(spark, [fact()], source).drop(*df.columns)
        df.crossJoin(F.broadcast(defaults_df)).write.parquet(
            f"{path}/{source.loads_table}.parquet"
        )
    save(
        path / "grid_master.parquet",
        schemas.GRID_MASTER_SCHEMA,
        map(cell, range(CELLS - 1)),
    )
    return str(path)


@contextmanager
def shuffled(spark):
    """Measure shuffle writes inside the context, setting the yielded object's `bytes` on exit."""

    def get_shuffle_write_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = SimpleNamespace(bytes=None)
    initial_bytes = get_shuffle_write_bytes()
    yield metrics
    metrics.bytes = get_shuffle_write_bytes() - initial_bytes


@pytest.mark.parametrize(
    "by", ["at", Descending("at"), Descending("at", nulls_first=True)]
)
def test_range_dedup_matches_window_dedup(spark, monkeypatch, by):
    monkeypatch.setattr(blocks, "_BUFFER_BYTES", 1)
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 50)
    df = spark.range(0, 25_000, 1, 2).selectExpr(
        "array(NULL, '', 'a', 'A', 'a ', 'é', '😀')[id % 7] AS name",
        "if(id % 2 = 0, 5, nullif(pmod(hash(id), 200) - 100, 0)) AS number",
        "timestamp_micros(nullif(pmod(hash(id, 1), 5) - 2, 1) * 100000000000000001) AS at",
        "float(array(NULL, 'NaN', 'Infinity', '-0.0', '0.1')[id % 5]) AS value",
        "id",
    )
    key_cols = ["name", "number"]
    order_by = [by, "id"]
    string_cols = [F.col(name).cast("string") for name in df.columns]
    expected_df = merge.first_per_key(df, key_cols, *order_by).orderBy(*key_cols)
    deduped_df = blocks.deduplicate_by_range(df, key_cols, order_by, 5, 25_000)
    assert (
        deduped_df.select(string_cols).collect()
        == expected_df.select(string_cols).collect()
    )
    assert deduped_df.select(F.spark_partition_id()).distinct().count() == 5


@pytest.mark.parametrize("size", [0, 1, 3])
def test_range_dedup_handles_fewer_keys_than_partitions(spark, size):
    df = spark.range(size).selectExpr("7 AS k", "id")
    deduped_df = blocks.deduplicate_by_range(df, ["k"], ["id"], 4, size)
    assert values(deduped_df) == [(7, 0)][:size]


def test_range_dedup_rejects_unsupported_orderings_and_nested_types(spark):
    df = spark.range(1).selectExpr(
        "id", "double(id) AS x", "'a' COLLATE UTF8_LCASE AS name"
    )
    assert blocks.supports_range_dedup(df.drop("name"), ["id"], [Descending("id")])
    assert not blocks.supports_range_dedup(df, ["name"], ["id"])
    assert not blocks.supports_range_dedup(df.drop("name"), ["id"], ["x"])
    assert not blocks.supports_range_dedup(df.drop("name"), ["id"], [F.desc("id")])
    assert not blocks.supports_range_dedup(
        df.selectExpr("id", "array(x)"), ["id"], ["id"]
    )

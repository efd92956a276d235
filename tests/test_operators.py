import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hourmesh.operators import joins, merge
from hourmesh.operators.ordering import (
    build_range_predicates,
    range_partition,
    with_running_total,
)
from tests.builders import at, fact, make_df, loads, values


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_get_latest_records_keeps_entire_row_from_last_load(spark):
    rows = [
        fact(load=1, temperature_2m=20.0, rain=1.0),
        fact(load=2, rain=2.0, inserted_at=at(0)),
        fact(load=2, rain=2.0, inserted_at=at(0)),
        fact(load=1, kind="forecast", temperature_2m=25.0),
    ]
    latest_df = merge.get_latest_records(loads(spark, rows))
    assert values(latest_df, "data_type", "temperature_2m", "rain") == [
        ("forecast", 25.0, None),
        ("historical", None, 2.0),
    ]


def test_dedup_applies_window_group_limit_before_shuffle(spark, capsys):
    loads_df = loads(spark, [fact(), fact(load=2)])
    for deduped_df in (
        merge.get_latest_records(loads_df),
        merge.deduplicate_loads(loads_df),
    ):
        pre_shuffle_plan = get_query_plan(deduped_df, capsys).split("Exchange")[1]
        assert "WindowGroupLimit" in pre_shuffle_plan


def test_overwrite_replaces_incoming_columns_and_preserves_others(spark):
    existing_df = make_df(spark, "k int, a int, b int", [(1, 10, 11), (2, 20, 21)])
    incoming_df = make_df(spark, "a int, k int", [(None, 2), (30, 3)])
    assert values(merge.overwrite(existing_df, incoming_df, ["k"])) == [
        (1, 10, 11),
        (2, None, 21),
        (3, 30, None),
    ]
    assert values(merge.classify_merge_outcomes(existing_df, incoming_df, ["k"])) == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]


def test_merge_keeps_latest_fetch_with_nulls_first_and_prefers_incoming_on_ties(spark):
    schema = "k int, inserted_at timestamp, side string"
    fetch_times = [at(2), at(2), None, at(2)]
    existing_df = make_df(
        spark, schema, [(k, ts, "old") for k, ts in enumerate(fetch_times)]
    )
    incoming_df = make_df(
        spark, schema, [(k, at(h), "new") for k, h in enumerate([1, 3, 3, 2])]
    )
    merged_df = merge.merge_keep_first(
        existing_df, incoming_df, ["k"], merge.fetch_time_desc()
    )
    assert values(merged_df, "k", "side") == [
        (0, "old"),
        (1, "new"),
        (2, "old"),
        (3, "new"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    join_key_expr = (
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN 7 ELSE id END AS k"
    )
    fact_df = spark.range(300, numPartitions=6).selectExpr("id", join_key_expr)
    dim_df = spark.range(100).selectExpr("int(id) AS k", "string(id) AS name")
    plain_join_df = fact_df.join(dim_df, "k", how)
    expected = values(plain_join_df, *fact_df.columns, *plain_join_df.columns[2:])
    assert values(joins.join_dimension(fact_df, dim_df, ["k"], how)) == expected


def test_join_dimension_broadcasts_only_below_size_threshold(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5_000)
    for length, is_salted in ((100, False), (1_000, True)):
        dim_df = spark.range(10).selectExpr("id", f"repeat('x', {length}) AS name")
        assert (
            "_salt"
            in get_query_plan(
                joins.join_dimension(spark.range(100), dim_df, ["id"]), capsys
            )
        ) == is_salted


@pytest.mark.parametrize(
    "nested",
    ["array(text, NULL)", "map(1, text)", "array(struct(array(text)))", "struct(text)"],
)
def test_join_dimension_size_estimate_includes_nested_strings(
    spark, monkeypatch, capsys, nested
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5_000)
    for length, is_salted in ((100, False), (1_000, True)):
        text_df = spark.range(10).selectExpr("id", f"repeat('x', {length}) AS text")
        dim_df = text_df.selectExpr("id", f"if(id > 0, {nested}, NULL) AS names")
        assert (
            "_salt"
            in get_query_plan(
                joins.join_dimension(spark.range(100), dim_df, ["id"]), capsys
            )
        ) == is_salted


def test_salted_join_spreads_identical_rows_across_partitions(
    spark, many_partitions, no_broadcasts
):
    skewed_df = spark.range(8_000, numPartitions=16).selectExpr("7L AS id")
    joined_df = joins.join_dimension(
        skewed_df, spark.range(10).withColumn("double", F.col("id") * 2), ["id"]
    )
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id(), "double").count()
    assert max(size for _, _, size in values(partition_sizes_df)) <= 4_000


def test_running_total_spans_partitions_and_includes_ties(spark, many_partitions):
    rng = random.Random(1)
    rows = sorted((rng.randrange(-60, 60), rng.randrange(10**12)) for _ in range(400))
    expected = dict(
        zip((key for key, _ in rows), accumulate(amount for _, amount in rows))
    )
    input_df = make_df(spark, "k bigint, amount bigint", rng.sample(rows, len(rows)))
    assert range_partition(input_df, ["k"]).select("slice_no").distinct().count() > 4
    totals_df = with_running_total(input_df, ["k"], F.col("amount"), "total")
    assert values(totals_df) == [(key, amount, expected[key]) for key, amount in rows]


def test_running_total_handles_empty_input(spark):
    assert values(with_running_total(spark.range(0), ["id"], F.lit(1), "rank")) == []


@pytest.mark.parametrize("size", [0, 1, 90])
def test_range_predicates_cover_every_row_once_in_order(spark, size):
    df = spark.range(size)
    partitions = [
        values(df.filter(predicate))
        for predicate in build_range_predicates(df, "id", 3)
    ]
    assert sum(partitions, []) == values(df)

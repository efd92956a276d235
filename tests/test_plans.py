import random
import time
from datetime import date, timedelta
from functools import partial
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmesh import schemas
from hourmesh.plans import backfills, requests, windows
from hourmesh.plans.packing import QuotaPosition, advance_position, pack_into_days
from tests.builders import DAY, at, make_df, values


def make_orders(spark, *orders):
    rows = [
        {"order_id": n, "region_name": "north"} | order
        for n, order in enumerate(orders)
    ]
    return make_df(spark, schemas.JOB_ORDERS_SCHEMA, rows)


def make_date_range_order(
    start: str, end: str, command: str = "historical", **overrides
) -> dict:
    date_range = {
        "start_date": date.fromisoformat(start),
        "end_date": date.fromisoformat(end),
    }
    return {"command": command} | date_range | overrides


def test_chunks_are_aligned_to_month_starts_then_clipped(spark):
    weather_options = {"sources": ["weather", "weather", "Air_Quality", None]}
    orders_df = make_orders(
        spark,
        make_date_range_order("2023-12-15", "2024-03-01", **weather_options),
        make_date_range_order(
            "2022-03-20", "2022-10-05", sources=["air_quality"], chunk_months=3
        ),
        make_date_range_order("2024-01-31", "2024-01-31", chunk_months=2**31 - 1),
        make_date_range_order("2024-02-01", "2024-01-01"),
        make_date_range_order("2024-01-01", "2024-02-01", chunk_months=0),
        make_date_range_order("2024-01-01", "2024-02-01", sources=[]),
    )
    assert values(
        windows.plan_historical_chunks(orders_df), "order_id", "tag", "n_days"
    ) == [
        (0, "weather_2023-12-15_2023-12-31", 17),
        (0, "weather_2024-01-01_2024-01-31", 31),
        (0, "weather_2024-02-01_2024-02-29", 29),
        (0, "weather_2024-03-01_2024-03-01", 1),
        (1, "air_quality_2022-08-01_2022-08-31", 31),
        (1, "air_quality_2022-09-01_2022-10-05", 35),
        (2, "air_quality_2024-01-31_2024-01-31", 1),
        (2, "weather_2024-01-31_2024-01-31", 1),
    ]


def test_only_valid_manifest_with_integer_ids_marks_batches_done(spark):
    # Synthetic manifests, most of them deliberately malformed.
    valid_manifests = [
        '{"done_batches": [0]}',
        '{"done_batches":[0],"x":1,"x":2}',
        '{"done_batches":[0],"m":{"a":1,"a":2}}',
        '{"done_batches": [1], "done_batches": [ 0 ]}',
        ' {\n "other": 1, "done_batches": [0, 0, -1, 7, 4294967297, 123456789012345678901234]}\n',
    ]
    malformed_manifests = [
        *(None, "", "{}", "null", '{"done_batches": [0', '{"done_batches": [0]'),
        *(
            '{"done_batches": [0]} x',
            '{"done_batches": [0]}}',
            '{"done_batches": [0]}]',
        ),
        *(
            '{"done_batches": [0]}, "a": 1',
            '{"done_batches": [0]}{"done_batches": [0]}',
        ),
        *('[{"done_batches": [0]}]', "{'done_batches': [0]}", '{"Done_Batches": [0]}'),
        *(
            '{"done_batches": "[0]"}',
            '{"done_batches": ["0"]}',
            '{"done_batches": [0.0]}',
        ),
        *(
            '{"done_batches": [0, null]}',
            '{"done_batches": [[0]]}',
            '{"done_batches": 0}',
        ),
    ]
    manifests = valid_manifests + malformed_manifests
    files = [
        {
            "file_path": f"{n}/raw/weather/2024-01-01_2024-01-28/_manifest.json",
            "file_text": text,
        }
        for n, text in enumerate(manifests)
    ]
    orders = [
        make_date_range_order(
            "2024-01-01", "2024-01-28", "backfill", region_name=str(n), n_cells=57
        )
        for n in range(len(manifests) + 1)
    ]
    files_df = make_df(spark, schemas.OUTPUT_FILES_SCHEMA, files)
    pending_df = backfills.find_pending_batches(make_orders(spark, *orders), files_df)
    states = (
        ["read"] * len(valid_manifests)
        + ["damaged"] * len(malformed_manifests)
        + ["absent"]
    )
    assert values(pending_df.filter("batch_no = 1")) == [
        (n, 1, 7, s, 46) for n, s in enumerate(states)
    ]
    first_batches = values(pending_df.filter("batch_no = 0"), "order_id")
    assert first_batches == [(n,) for n, state in enumerate(states) if state != "read"]


def place(position: QuotaPosition, units: int, quota: int) -> QuotaPosition:
    if position.used == 0 or position.used + units <= quota:
        return QuotaPosition(position.day, position.used + units)
    return QuotaPosition(position.day + 1, units)


@settings(database=None, deadline=None)
@given(st.integers(0, 40), st.integers(1, 30), st.integers(1, 40))
def test_advance_position_matches_sequential_placement(used_units, n_batches, units):
    position = QuotaPosition(3, used_units)
    for _ in range(n_batches):
        position = place(position, units, 30)
    assert (
        advance_position(QuotaPosition(3, used_units), n_batches, units, 30) == position
    )


@pytest.mark.parametrize(("largest", "quota"), [(130, 100), (9, 100), (3, 1500)])
def test_partitioned_packing_matches_sequential_packing(
    spark, many_partitions, largest, quota
):
    rng = random.Random(largest)
    rows, expected, positions = [], [], {}
    for order_id in range(600):
        region = rng.choice(["busy"] * 12 + ["alpine", "coast", "delta"])
        n_batches = rng.randint(1, 6)
        units = rng.randint(1, largest)
        last_units = rng.randint(1, units)
        days = []
        for batch_units in [units] * (n_batches - 1) + [last_units]:
            positions[region] = place(
                positions.get(region, QuotaPosition()), batch_units, quota
            )
            days.append(positions[region].day)
        rows.append((order_id, region, n_batches, units, last_units))
        expected.append((order_id, days[0], days[-1]))
    schema = "order_id long, region_name string, n_batches int, batch_units long, last_units long"
    packed_df = pack_into_days(make_df(spark, schema, rows), quota)
    assert values(packed_df, "order_id", "first_day", "last_day") == expected


def test_packs_many_small_orders_within_time_limit(spark):
    units, quota, n_orders = 644, 1_960_000, 200_000
    orders_df = spark.range(n_orders).selectExpr(
        "id AS order_id",
        "'busy' AS region_name",
        "1 AS n_batches",
        *(f"{units}L AS {name}" for name in ("batch_units", "last_units")),
    )
    start_time = time.monotonic()
    days = values(pack_into_days(orders_df, quota), "order_id", "last_day")
    assert time.monotonic() - start_time < 60
    positions = accumulate(
        [units] * n_orders, partial(place, quota=quota), initial=QuotaPosition()
    )
    assert days == [(n - 1, position.day) for n, position in enumerate(positions) if n]


def test_window_end_is_null_when_horizon_overflows_date_range(spark):
    orders_df = make_orders(
        spark, {"command": "forecast", "run_date": DAY, "weather_days": 2**31 - 1}
    )
    assert values(
        windows.resolve_recurring_windows(orders_df), "source", "window_end", "n_days"
    ) == [
        ("air_quality", DAY + timedelta(6), 7),
        ("weather", None, 2**31 - 1),
    ]


def test_assigns_batches_in_cell_id_order_across_partitions(spark, many_partitions):
    ids = random.Random(7).sample(range(-(10**15), 10**15), 230)
    assigned_df = requests.assign_batches(make_df(spark, "cell_id long", zip(ids)))
    assert values(assigned_df) == [
        (cell_id, *divmod(n, 50)) for n, cell_id in enumerate(sorted(ids))
    ]


def test_rolling_usage_excludes_window_start_and_compares_limits_exactly(
    spark, many_partitions
):
    # 2,800 cell-days of weather cost 657.14 API calls, and 2,548 cost 598.
    request_specs = [(0, 182), (59.999999, 18), (60, 0), (60, 14), (3600, 0)]
    rows = [
        (
            n,
            "weather",
            "historical",
            DAY,
            DAY,
            at(0) + timedelta(seconds=offset_seconds),
        )
        for n, (offset_seconds, _) in enumerate(request_specs)
    ]
    cells = [
        (n, ordinal)
        for n, (_, size) in enumerate(request_specs)
        for ordinal in range(size)
    ]
    usage_df = requests.compute_rolling_usage(
        make_df(
            spark,
            schemas.FETCH_REQUESTS_SCHEMA,
            [*rows, (9, "weather", "forecast", DAY, DAY, at(0))],
        ),
        make_df(spark, schemas.REQUEST_CELLS_SCHEMA, cells),
    )
    assert values(usage_df, "batch_id", "minute_cost", "hour_cost", "over_limit") == [
        (0, 598, 598, "none"),
        (1, 200 * 46 / 14, 200 * 46 / 14, "minute"),
        (2, 32 * 46 / 14, 214 * 46 / 14, "none"),
        (3, 32 * 46 / 14, 214 * 46 / 14, "none"),
        (4, 0, 32 * 46 / 14, "none"),
        (9, 0, 0, "none"),
    ]

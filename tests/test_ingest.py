import pytest
from hourmesh.ingest.conform import cast_to_store_types
from tests.builders import INF, NAN, at, make_df, loads, values

START = int(at(0).timestamp())


def test_weather_codes_round_half_away_from_zero_or_become_null(spark):
    codes = [2.5, -2.5, 0.49999997, 32767.4, 32767.5, -32768.0, NAN, INF, 1e30]
    df = make_df(spark, "n int, weather_code float", enumerate(codes))
    assert [code for _, code in values(cast_to_store_types(df))] == [
        *(3, -3, 0, 32767, None, -32768),
        *(None, None, None),
    ]

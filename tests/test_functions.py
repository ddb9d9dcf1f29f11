"""Tests for timestamp parsing, number parsing and time arithmetic."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from climalert.functions import numbers, times
from tests.support.building import create_df

DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def apply(spark, column_fn, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_strict_timestamp_parsing(spark):
    expected = {
        "2025-03-09 02:30:00": DST_GAP_TIME,
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-02-29 00:00:00": None,
        "2025-03-09 24:00:00": None,
        "2025-03-09 02:30:60": None,
        "0000-01-01 00:00:00": None,
        "2025-03-09T02:30:00": None,
        "2025-03-09 02:30:00 ": None,
        "2025-03-09 02:30:00\n": None,
        "2025-03-09": None,
        "２０２５-03-09 02:30:00": None,
        None: None,
    }
    assert apply(spark, times.exact_time, expected) == expected


def test_lenient_timestamp_parsing(spark):
    expected = {
        " 2025-03-09 02:30:00 ": DST_GAP_TIME,
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30:00Z": DST_GAP_TIME,
        "2025-03-09T04:30:00+02:00": DST_GAP_TIME,
        "2025-03-08 21:00:00-05:30": DST_GAP_TIME,
        "2025-03-09T02:30:00.9999999": DST_GAP_TIME + timedelta(microseconds=999_999),
        "2025-03-09 02:30": None,
        "2025-03": None,
        "\t2025-03-09": None,
        "2025-03-09 02:30:00 UTC": None,
        "now": None,
    }
    assert apply(spark, times.lenient_time, expected) == expected


def test_iso_timestamp_parsing_requires_time_zone(spark):
    expected = {
        "2025-03-09T02:30:00.250Z": DST_GAP_TIME + timedelta(milliseconds=250),
        "2025-03-09T04:30:00+02:00": DST_GAP_TIME,
        "2025-03-09T02:30:00.250": None,
        "2025-03-09": None,
    }
    assert apply(spark, times.iso_time, expected) == expected


def test_microseconds_and_instants_round_trip(spark):
    timestamps = [
        DST_GAP_TIME,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 1, 1, 0, 0, 0, 999_999),
    ]
    epoch_micros = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    assert apply(spark, times.micros, timestamps, "timestamp_ntz") == epoch_micros
    round_tripped = apply(
        spark,
        lambda ts: times.from_instant(times.to_instant(ts)),
        timestamps,
        "timestamp_ntz",
    )
    assert round_tripped == dict(zip(timestamps, timestamps))


def test_decimal_parsing(spark):
    expected = {"-999": -999.0, "+.5": 0.5, "5.": 5.0, "1E2": 100.0}
    expected |= dict.fromkeys(
        ["", ".", "36,5", "NaN", "Infinity", "1e999", "1d", "0x10", "1 2"]
    )
    assert apply(spark, numbers.parse_decimal, expected) == expected


def test_integer_parsing(spark):
    expected = {"007": 7, "+1": 1, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "1.0", " 1", ""])
    assert apply(spark, numbers.parse_integer, expected) == expected


def test_floor_to_rounds_negative_numbers_down(spark):
    expected = {-11: -20, -10: -10, -1: -10, 0: 0, 19: 10}
    assert (
        apply(spark, lambda n: numbers.floor_to(n, 10), expected, "bigint") == expected
    )

"""Tests for encoding and decoding readings and alerts. The corrupted values are synthetic."""

import hashlib
import json
import re
import uuid
from datetime import UTC, datetime

from pyspark.sql.functions import col

from climalert.operators import reading_alerts, readings, window_alerts
from climalert.settings import Limits, Topics
from tests.support.building import (
    at,
    create_df,
    create_reading_log_df,
    encode_reading,
    create_records_df,
)
from tests.support.comparing import collect_sorted_rows

ALERT_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, t_avg double, h_avg double, "
    "code string, message string"
)


def to_records(messages_df):
    return messages_df.select(col("msg_value").cast("binary"))


def test_malformed_records_get_first_applicable_rejection_reason(spark):
    expected = {
        encode_reading(0): None,
        encode_reading(0, temperature="41", humidity=None, sensor="s-1"): None,
        None: "null_value",
        encode_reading(0)[:-1] + b', "unit": "\xb0C"}': "bad_utf8",
        b"": "bad_json",
        b"[1]": "bad_json",
        b"{}": "no_timestamp",
        b'{"timestamp": null, "Timestamp": "2025-03-09 02:00:00"}': "no_timestamp",
        b'{"timestamp": 1741485600}': "bad_timestamp",
        b'{"timestamp": "2025-03-09"}': "bad_timestamp",
    }
    decoded_df = readings.decode(create_records_df(spark, expected))
    assert collect_sorted_rows(decoded_df, "msg_offset", "reason") == list(
        enumerate(expected.values())
    )
    valid_df, malformed_df = readings.split_malformed(decoded_df)
    assert (valid_df.count(), malformed_df.count()) == (2, 8)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    decoded_df = readings.decode(
        create_records_df(spark, [encode_reading(5, temperature=30.0, humidity=10)])
    )
    rows = collect_sorted_rows(
        decoded_df, "sensor_id", "event_time", "temperature", "humidity"
    )
    assert rows == [(1, at(5), None, 10)]


def test_readings_are_encoded_with_ordered_fields_and_unique_keys(spark):
    readings_df = create_reading_log_df(spark, [(7, 1.9, 41, None)] * 2)
    messages = readings.encode(readings_df, "feed").collect()
    expected_json = '{"sensor_id":7,"timestamp":"2025-03-09 02:00:01","temperature":41,"humidity":null}'
    assert [(message.topic, message.msg_value) for message in messages] == [
        ("feed", expected_json)
    ] * 2
    assert len({uuid.UUID(message.msg_key) for message in messages}) == 2


def test_window_alert_payload_preserves_field_order_and_omits_nulls(spark):
    alerts_df = create_df(
        spark, [(at(0), at(60), 35.5, None, "0103", "Cold")], ALERT_SCHEMA
    )
    (message,) = window_alerts.encode(alerts_df, "alerts").collect()
    *fields, (last_field_name, processed_at) = json.loads(message.msg_value).items()
    window = {"start": "2025-03-09T02:00:00.000Z", "end": "2025-03-09T02:01:00.000Z"}
    assert fields == [
        ("window", window),
        ("t_avg", 35.5),
        ("code", "0103"),
        ("message", "Cold"),
    ]
    assert last_field_name == "timestamp" and re.fullmatch(
        r"[\d-]{10}T[\d:]{8}\.\d{3}Z", processed_at
    )
    assert (
        abs((datetime.now(UTC) - datetime.fromisoformat(processed_at)).total_seconds())
        < 600
    )
    assert uuid.UUID(message.msg_key).version == 4


def test_window_alerts_round_trip(spark):
    rows = [
        (at(0), at(60), 1 / 3, 2.5e9, "007", ' "Kühl"\n\\ 🌡 '),
        (at(30), at(90), None, 1e-7, None, None),
        (at(60), at(120), -0.1, 40.0, "", "plain"),
    ]
    messages_df = window_alerts.encode(create_df(spark, rows, ALERT_SCHEMA), "alerts")
    assert (
        collect_sorted_rows(
            window_alerts.decode(to_records(messages_df)), *window_alerts.ALERT_COLUMNS
        )
        == rows
    )


def test_idempotency_key(spark):
    schema = "window_start timestamp_ntz, code string, metric string"
    alert_df = create_df(spark, [(at(0), "ü1", "humidity")], schema)
    expected = hashlib.sha256("1741485600|ü1|humidity".encode()).hexdigest()
    assert collect_sorted_rows(alert_df.select(window_alerts.idempotency_key())) == [
        (expected,)
    ]


def test_readings_trigger_alerts_only_outside_limits(spark):
    rows = [
        (1, 0, 40, 20),
        (2, 0, 40, 80),
        (3, 0, None, None),
        (4, 0, 41, 19),
        (5, None, None, 81),
    ]
    alerts_df = reading_alerts.generate_alerts(create_reading_log_df(spark, rows))
    assert collect_sorted_rows(alerts_df, "building_id", "topic", "alert") == [
        (4, "humidity_alerts", "Humidity out of range: 19%"),
        (4, "temperature_alerts", "Temperature too high: 41 C"),
        (5, "humidity_alerts", "Humidity out of range: 81%"),
    ]


def test_reading_alerts_respect_settings_and_round_trip(spark):
    limits = Limits(max_temperature=-5, clear_temperature=-7)
    topics = Topics(temperature_alerts="t")
    alerts_df = reading_alerts.generate_alerts(
        create_reading_log_df(spark, [(None, 0, -4, 50)]), limits, topics
    )
    messages_df = reading_alerts.encode(alerts_df)
    expected_json = '{"building_id":null,"alert":"Temperature too high: -4 C"}'
    assert collect_sorted_rows(messages_df, "topic", "msg_key", "msg_value") == [
        ("t", None, expected_json)
    ]
    decoded_df = reading_alerts.decode(to_records(messages_df))
    assert collect_sorted_rows(decoded_df, "building_id", "metric", "measured") == [
        (None, "temperature", -4.0)
    ]

"""Encode and decode sensor reading messages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, when

from climalert.functions.times import READING_TIME_FORMAT, exact_time
from climalert.operators.payloads import (
    no_payload_reason,
    with_column_computed_once,
    with_payload,
)
from climalert.schemas import READING_PAYLOAD_SCHEMA

TimeParser = Callable[[Column], Column]


def decode_sensor_values(records: DataFrame) -> DataFrame:
    """Add ``sensor_id``, ``time_text``, ``temperature`` and ``humidity``, null if unparseable.

    Use instead of ``decode`` to avoid the cost of timestamp parsing when event time is not needed.
    """
    return with_payload(records, READING_PAYLOAD_SCHEMA).select(
        *records.columns, *_payload_fields()
    )


def decode(records: DataFrame, parse_time: TimeParser = exact_time) -> DataFrame:
    """Add typed reading columns to every record, without failing on or dropping malformed ones.

    Adds ``sensor_id``, ``time_text``, ``event_time``, ``temperature`` and ``humidity``, each null
    if unparseable, and a rejection ``reason`` for invalid records. Only a valid timestamp is
    required: a missing or mistyped sensor ID or metric does not invalidate a reading.
    """
    payload = col("payload")
    decoded = with_payload(records, READING_PAYLOAD_SCHEMA, present=["timestamp"])
    decoded = with_column_computed_once(
        decoded, "event_time", parse_time(payload["timestamp"])
    )
    reason = (
        when(payload.isNull(), no_payload_reason())
        .when(~payload["has_timestamp"], "no_timestamp")
        .when(col("event_time").isNull(), "bad_timestamp")
    )
    return decoded.select(
        *records.columns, *_payload_fields(), "event_time", reason.alias("reason")
    )


def split_malformed(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded records into valid readings and malformed records."""
    is_valid = col("event_time").isNotNull()
    return decoded.where(is_valid).drop("reason"), decoded.where(~is_valid)


def good_readings(records: DataFrame, parse_time: TimeParser = exact_time) -> DataFrame:
    """Decode records and return only the valid readings."""
    return split_malformed(decode(records, parse_time))[0]


def encode(logged: DataFrame, topic: str, key: Column | None = None) -> DataFrame:
    """Add ``topic``, ``msg_key`` and ``msg_value`` to logged readings.

    The key defaults to a random UUID. Missing values are written as JSON null.
    """
    payload = struct(
        "sensor_id", col("reading_time").alias("timestamp"), "temperature", "humidity"
    )
    options = {"ignoreNullFields": "false", "timestampNTZFormat": READING_TIME_FORMAT}
    return logged.withColumns(
        {
            "topic": lit(topic),
            "msg_key": expr("uuid()") if key is None else key,
            "msg_value": to_json(payload, options),
        }
    )


def _payload_fields() -> list[Column | str]:
    time_text = col("payload.timestamp").alias("time_text")
    return ["payload.sensor_id", time_text, "payload.temperature", "payload.humidity"]

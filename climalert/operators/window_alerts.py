"""Serialize and deserialize window alert messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unix_seconds,
    when,
)

from climalert.functions.strict_json import decode_utf8
from climalert.functions.times import (
    ALERT_TIME_FORMAT,
    from_instant,
    iso_time,
    to_instant,
)
from climalert.operators.payloads import (
    no_payload_reason,
    undecodable_reason,
    with_column_computed_once,
    with_payload,
)
from climalert.schemas import WINDOW_ALERT_PAYLOAD_SCHEMA

ALERT_COLUMNS = ("window_start", "window_end", "t_avg", "h_avg", "code", "message")


def encode(alerts: DataFrame, topic: str, key: Column | None = None) -> DataFrame:
    """Add ``topic``, ``msg_key`` and ``msg_value`` to alerts. The key defaults to a random UUID.

    The JSON value omits null fields and ends with the processing time, which is constant within
    a batch.
    """
    payload = struct(
        struct(
            col("window_start").alias("start"), col("window_end").alias("end")
        ).alias("window"),
        "t_avg",
        "h_avg",
        "code",
        "message",
        from_instant(current_timestamp()).alias("timestamp"),
    )
    options = {"ignoreNullFields": "true", "timestampNTZFormat": ALERT_TIME_FORMAT}
    return alerts.withColumns(
        {
            "topic": lit(topic),
            "msg_key": expr("uuid()") if key is None else key,
            "msg_value": to_json(payload, options),
        }
    )


def idempotency_key(*extra_columns: str) -> Column:
    """Build a deterministic key from the window start, code, metric and any extra columns.

    On a compacted topic, a republished alert then replaces its earlier copy.
    """
    start_seconds = unix_seconds(to_instant(col("window_start")))
    parts = [
        start_seconds,
        coalesce("code", lit("")),
        col("metric"),
        *map(col, extra_columns),
    ]
    return sha2(concat_ws("|", *[part.cast("string") for part in parts]), 256)


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Return one alert per window, non-null code and metric, keeping the minimum ``message``."""
    return (
        alerts.where(col("code").isNotNull())
        .groupBy("window_start", "window_end", "t_avg", "h_avg", "metric", "code")
        .agg(F.min("message").alias("message"))
    )


def decode(records: DataFrame) -> DataFrame:
    """Add the parsed alert columns to every record, with ``is_object`` and ``processed_at``.

    A malformed field makes only its own column null. ``reason`` explains why a record is not a
    valid alert, which requires a code, a window start and a window end.
    """
    payload = col("payload")
    window_bounds = struct(
        iso_time(payload["window"]["start"]).alias("window_start"),
        iso_time(payload["window"]["end"]).alias("window_end"),
    )
    decoded = with_column_computed_once(
        with_payload(records, WINDOW_ALERT_PAYLOAD_SCHEMA), "times", window_bounds
    )
    is_invalid_window = (
        col("times.window_start").isNull() | col("times.window_end").isNull()
    )
    reason = (
        when(payload.isNull(), no_payload_reason())
        .when(payload["code"].isNull(), "no_code")
        .when(is_invalid_window, "bad_window")
    )
    return decoded.select(
        *records.columns,
        payload.isNotNull().alias("is_object"),
        "times.*",
        *[payload[name].alias(name) for name in ("t_avg", "h_avg", "code", "message")],
        iso_time(payload["timestamp"]).alias("processed_at"),
        reason.alias("reason"),
    )


def with_alert_text(records: DataFrame) -> DataFrame:
    """Add the value decoded as UTF-8 in ``alert_text``, or the failure reason in ``problem``."""
    return records.withColumns(
        {"alert_text": decode_utf8(col("msg_value")), "problem": undecodable_reason()}
    )

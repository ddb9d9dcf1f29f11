"""Schemas for the records, tables and JSON payloads shared between jobs."""

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

# Broker record schema common to all sources. Timestamps are timezone-naive and represent UTC.
RECORD_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_time timestamp_ntz, msg_time_type int"
)

LOGGED_READING_SCHEMA = (
    "sensor_id bigint, reading_time timestamp_ntz, temperature int, humidity int"
)

EVENT_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

RULE_BOUND_COLUMNS = (
    "humidity_min",
    "humidity_max",
    "temperature_min",
    "temperature_max",
)
RULE_COLUMNS = ("id", *RULE_BOUND_COLUMNS, "code", "message")
RAW_RULE_SCHEMA = ", ".join(f"{name} string" for name in RULE_COLUMNS)

EVENT_COLUMNS = ("id", "event_time", "value")
RAW_EVENT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_COLUMNS)

# JSON payload schemas. Field order matches what the producers write.
READING_PAYLOAD_SCHEMA = (
    StructType()
    .add("sensor_id", LongType())
    .add("timestamp", StringType())
    .add("temperature", IntegerType())
    .add("humidity", IntegerType())
)

WINDOW_ALERT_PAYLOAD_SCHEMA = (
    StructType()
    .add("window", StructType().add("start", StringType()).add("end", StringType()))
    .add("t_avg", DoubleType())
    .add("h_avg", DoubleType())
    .add("code", StringType())
    .add("message", StringType())
    .add("timestamp", StringType())
)

READING_ALERT_PAYLOAD_SCHEMA = (
    StructType().add("building_id", LongType()).add("alert", StringType())
)

"""Plans that decode and analyze the topic messages in a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from climalert.analytics import feed_health, pacing, published_alerts
from climalert.functions.strict_json import decode_utf8
from climalert.functions.times import lenient_time
from climalert.operators import reading_alerts, readings, window_alerts
from climalert.operators.rules import RuleSet
from climalert.settings import Windows
from climalert.sources.snapshot import read_table

_POSITION_COLUMNS = ("msg_partition", "msg_offset")


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every sensor topic record into a typed reading, with nulls for malformed fields."""
    decoded = readings.decode(read_table(spark, data_dir, "sensor_messages"))
    key = decode_utf8(col("msg_key")).alias("msg_key")
    return decoded.select(
        *_POSITION_COLUMNS, key, "sensor_id", "event_time", "temperature", "humidity"
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each timestamp string both strictly and leniently, to show which jobs accept it."""
    decoded = readings.decode(read_table(spark, data_dir, "sensor_messages"))
    return decoded.where(col("time_text").isNotNull()).select(
        *_POSITION_COLUMNS,
        "time_text",
        col("event_time").alias("exact_time"),
        lenient_time(col("time_text")).alias("lenient_time"),
    )


def decode_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON objects on the window alert topic into typed rows."""
    decoded = window_alerts.decode(read_table(spark, data_dir, "window_alert_messages"))
    json_objects = decoded.where("is_object")
    return json_objects.select(
        *_POSITION_COLUMNS, *window_alerts.ALERT_COLUMNS, "processed_at"
    )


def decode_reading_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode single-reading alerts, extracting the metric and value from the alert text."""
    decoded = reading_alerts.decode(
        read_table(spark, data_dir, "reading_alert_messages")
    )
    return decoded.select(
        "topic", *_POSITION_COLUMNS, "building_id", "alert", "metric", "measured"
    )


def audit_published_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every published window alert against the current rules."""
    rules = RuleSet.of(read_table(spark, data_dir, "alert_rules"))
    return published_alerts.audit(
        read_table(spark, data_dir, "window_alert_messages"), rules
    )


def alert_publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-publication latency and how often alerts were republished, per day and code."""
    return published_alerts.compute_publication_delays(
        read_table(spark, data_dir, "window_alert_messages")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, offset gaps and out-of-order timestamps for every topic partition."""
    table_names = ("sensor_messages", "window_alert_messages", "reading_alert_messages")
    return feed_health.audit_offsets(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in sensor payloads to detect schema drift."""
    return feed_health.profile_json_fields(
        read_table(spark, data_dir, "sensor_messages")
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would be late under each candidate watermark delay."""
    return pacing.compute_lateness_tradeoff(
        read_table(spark, data_dir, "sensor_messages")
    )


def late_reading_causes(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Find sensors whose fast clocks cause other sensors' on-time readings to count as late."""
    return pacing.find_lateness_causes(
        read_table(spark, data_dir, "sensor_messages"), windows
    )


def intake_limit_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the sensor topic backlog under each candidate limit on records per trigger."""
    return pacing.simulate_intake_backlog(
        read_table(spark, data_dir, "sensor_messages")
    )


def sensor_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retries, invalid timestamps, missing measurements and clock skew per sensor."""
    return feed_health.summarize_feed_quality(
        read_table(spark, data_dir, "sensor_messages")
    )


def approx_heavy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sensors that send at least 0.5% of the topic's records."""
    return feed_health.find_heavy_hitter_sensors(
        read_table(spark, data_dir, "sensor_messages")
    )


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the device logs with the sensor topic, per sensor and date."""
    reading_log = read_table(spark, data_dir, "sensor_readings")
    return feed_health.reconcile_log_with_topic(
        reading_log, read_table(spark, data_dir, "sensor_messages")
    )

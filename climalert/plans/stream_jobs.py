"""Replay a snapshot through the streaming jobs for readings, alert topics and event files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from climalert.operators import reading_alerts
from climalert.operators.window_alerts import ALERT_COLUMNS
from climalert.plans.replay import Replay
from climalert.streaming import alert_topic, event_files, feed, printer, sensors
from climalert.streaming import reading_alerts as alert_jobs

_POSITION_COLUMNS = ("msg_partition", "msg_offset")


def reading_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and humidity alert messages with their source partition and offset."""
    replay = Replay(spark, data_dir, "sensor_messages")
    alert_jobs.route_alerts(spark, replay.settings)
    published_df = replay.published(*replay.settings.topics.reading_alerts)
    value = col("msg_value").cast("string")
    return reading_alerts.decode(published_df).select(
        *_POSITION_COLUMNS, "topic", "building_id", "alert", value
    )


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raise and one clear transition per temperature incident."""
    settings = Replay(spark, data_dir, "sensor_messages").settings
    alert_jobs.track_incidents(spark, settings)
    return alert_jobs.TRANSITIONS.load(spark, settings).drop("writer", "batch")


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-reading alert notifications with the count suppressed in each cooldown."""
    settings = Replay(spark, data_dir, "reading_alert_messages").settings
    alert_jobs.throttle_alerts(spark, settings)
    return alert_jobs.NOTIFICATIONS.load(spark, settings)


def stream_heat_humidity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature alerts that coincide with humidity alerts for the same building."""
    settings = Replay(spark, data_dir, "reading_alert_messages").settings
    alert_jobs.pair_heat_with_humidity(spark, settings)
    return alert_jobs.HEAT_WITH_HUMIDITY.load(spark, settings)


def alert_reader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded text or failure reason for each record in the window alert topic."""
    replay = Replay(spark, data_dir, "window_alert_messages")
    alert_topic.read_alerts(spark, replay.settings)
    texts_df = replay.published(replay.settings.topics.alert_texts)
    texts_df = texts_df.select(
        *_POSITION_COLUMNS, col("msg_value").cast("string").alias("alert_text")
    )
    malformed_df = alert_topic.MALFORMED_ALERTS.load(spark, replay.settings)
    errors_df = malformed_df.select(*_POSITION_COLUMNS, col("reason").alias("problem"))
    return texts_df.unionByName(errors_df, allowMissingColumns=True)


def print_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcript of all alert topics, printed in two runs separated by a restart."""
    window_table = "window_alert_messages"
    reading_table = "reading_alert_messages"
    replay = Replay(spark, data_dir, window_table)
    topics = replay.settings.topics
    tables_by_topic = {
        topics.window_alerts: window_table,
        topics.temperature_alerts: reading_table,
    }
    for _ in replay.two_deliveries_to(tables_by_topic):
        printer.print_alerts(spark, replay.settings)
    source_table = when(col("feed") == printer.WINDOW_FEED, window_table).otherwise(
        reading_table
    )
    return printer.read_transcript(spark, replay.settings).select(
        "run_no",
        source_table.alias("source_table"),
        "topic",
        *_POSITION_COLUMNS,
        "print_no",
        "alert_text"
    )


def compact_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert and the publication count for each window and code."""
    settings = Replay(spark, data_dir, "window_alert_messages").settings
    alert_topic.compact_alerts(spark, settings)
    latest_df = alert_topic.LATEST_ALERTS.load(spark, settings)
    return latest_df.select(*ALERT_COLUMNS, "copies", "first_sent", "last_sent")


def normalise_sensor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the republished, normalised sensor messages with their source partition and offset."""
    replay = Replay(spark, data_dir, "sensor_messages")
    feed.normalise_feed(spark, replay.settings)
    published_df = replay.published(replay.settings.topics.normalised_readings)
    return published_df.select(
        *_POSITION_COLUMNS, "msg_key", col("msg_value").cast("string")
    )


def archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's control totals by date and partition after two incremental loads."""
    replay = Replay(spark, data_dir, "sensor_messages")
    for _ in replay.two_deliveries():
        feed.archive_readings(spark, replay.settings)
    archive_df = feed.ARCHIVE.load(spark, replay.settings)
    return archive_df.groupBy("event_date", "msg_partition").agg(
        count("*").alias("readings"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum("temperature").alias("temperature_sum"),
        F.sum("humidity").alias("humidity_sum"),
    )


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor topic's readings, deduplicated to remove producer retries."""
    settings = Replay(spark, data_dir, "sensor_messages").settings
    feed.drop_retries(spark, settings)
    return feed.UNIQUE_READINGS.load(spark, settings).drop("writer", "batch")


def upsert_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window averages table after upserting two deliveries."""
    replay = Replay(spark, data_dir, "sensor_messages")
    for _ in replay.two_deliveries():
        feed.keep_window_averages(spark, replay.settings)
    return feed.WINDOW_AVERAGES.load(spark, replay.settings).drop("window_date")


def stream_approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of the delay between event time and arrival on the topic."""
    settings = Replay(spark, data_dir, "sensor_messages").settings
    feed.track_delays(spark, settings)
    return feed.DELIVERY_DELAYS.load(spark, settings).drop("msg_date")


def upsert_sensor_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each sensor after upserting two deliveries."""
    replay = Replay(spark, data_dir, "sensor_messages")
    for _ in replay.two_deliveries():
        sensors.keep_latest_readings(spark, replay.settings)
    latest_df = sensors.LATEST_READINGS.load(spark, replay.settings)
    return latest_df.select(
        "sensor_id", "event_time", "temperature", "humidity", "alerting"
    )


def stream_sensor_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the window rules to per-sensor averages so that alerts identify the building."""
    replay = Replay(spark, data_dir, "sensor_messages")
    replay.put_rules_in_force()
    sensors.match_sensor_windows(spark, replay.settings)
    return sensors.sensor_alerts(spark, replay.settings)


def stream_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's reporting runs (session windows) with their averages."""
    settings = Replay(spark, data_dir, "sensor_messages").settings
    sensors.summarise_runs(spark, settings)
    return sensors.reporting_runs(spark, settings)


def stream_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finished reporting runs written by the bounded-state job."""
    settings = Replay(spark, data_dir, "sensor_messages").settings
    sensors.store_finished_runs(spark, settings)
    return sensors.FINISHED_RUNS.load(spark, settings).drop("writer", "batch")


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors that have sent no messages for more than a day."""
    settings = Replay(spark, data_dir, "sensor_messages").settings
    sensors.track_contacts(spark, settings)
    return sensors.silent_sensors(spark, settings)


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV event files and return the valid events with typed columns."""
    replay = Replay(spark, data_dir, "event_lines")
    replay.restore_event_files()
    event_files.ingest_events(spark, replay.settings)
    return event_files.EVENTS.load(spark, replay.settings).drop("writer", "batch")


def stream_event_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in the CSV event files by sliding window and event value."""
    replay = Replay(spark, data_dir, "event_lines")
    replay.restore_event_files()
    event_files.count_events(spark, replay.settings)
    return event_files.EVENT_COUNTS.load(spark, replay.settings)

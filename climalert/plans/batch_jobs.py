"""Plans that run the batch jobs on a snapshot and return their stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from climalert.batch import backfill, history, intake, proposals, publish, retention
from climalert.operators import readings
from climalert.plans.replay import Replay


def publish_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reading log to the sensor topic and read the messages back."""
    replay = Replay(spark, data_dir, "sensor_readings")
    publish.publish_readings(spark, replay.settings)
    published = readings.decode_sensor_values(
        replay.published(replay.settings.topics.readings)
    )
    string_columns = [col(name).cast("string") for name in ("msg_key", "msg_value")]
    return published.select(
        *string_columns, "sensor_id", "time_text", "temperature", "humidity"
    )


def load_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the active rules from CSV as a typed table and preview them."""
    replay = Replay(spark, data_dir, "alert_rules")
    replay.put_rules_in_force()
    return intake.preview_rules(spark, replay.settings)


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid sensor records and return their raw bytes and rejection reasons."""
    settings = Replay(spark, data_dir, "sensor_messages").settings
    intake.split_topic(spark, settings)
    quarantined = intake.QUARANTINED_RECORDS.load(spark, settings)
    return quarantined.select("msg_partition", "msg_offset", "reason", "msg_value")


def backfill_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill window alerts from the full reading log, partitioned by date."""
    replay = Replay(spark, data_dir, "sensor_readings")
    replay.put_rules_in_force()
    backfill.backfill_window_alerts(spark, replay.settings)
    return backfill.WINDOW_ALERTS.load(spark, replay.settings)


def backfill_reading_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill single-reading alerts from the full reading log, partitioned by topic."""
    settings = Replay(spark, data_dir, "sensor_readings").settings
    backfill.backfill_reading_alerts(spark, settings)
    return backfill.READING_ALERTS.load(spark, settings)


def rollup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute, hour and day rollups per sensor, partitioned by grain and date."""
    settings = Replay(spark, data_dir, "sensor_readings").settings
    backfill.backfill_rollups(spark, settings)
    return backfill.ROLLUPS.load(spark, settings).drop("period_date")


def merge_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's readings into the logged history, keeping one per sensor and second."""
    settings = Replay(spark, data_dir, "sensor_messages").settings
    history.merge_log(spark, settings)
    history.merge_topic(spark, settings)
    return history.read_history(spark, settings)


def expire_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy and return the remaining readings with their retention reasons."""
    settings = Replay(spark, data_dir, "sensor_readings").settings
    retention.store_log(spark, settings)
    retention.expire_readings(spark, settings)
    return retention.retained_readings(spark, settings)


def propose_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rules from the reading log, reload them from file and count their matching windows."""
    return proposals.propose_rules(
        spark, Replay(spark, data_dir, "sensor_readings").settings
    )

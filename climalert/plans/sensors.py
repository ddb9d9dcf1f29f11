"""Sensor-level reports and models computed from a snapshot's reading log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from climalert.analytics import (
    breaches,
    co_alerting,
    event_effects,
    feed_health,
    summaries,
    timelines,
)
from climalert.models import anomalies, calibration, clustering, forecast, heat_risk
from climalert.operators.events import parse_lines
from climalert.settings import Limits
from climalert.sources.snapshot import read_table


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and affected buildings for each candidate single-reading threshold."""
    return breaches.sweep_thresholds(_log(spark, data_dir))


def top_alerting_sensors(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return the ten buildings with the most single-reading alerts for each day."""
    return breaches.rank_top_alerting_sensors(_log(spark, data_dir), limits)


def time_in_breach(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute the time spent outside the limits, per building and day."""
    return breaches.time_in_breach(_log(spark, data_dir), limits)


def event_climate_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's readings in the five minutes before and after each of its events."""
    lines_df = read_table(spark, data_dir, "event_lines").where(col("line_no") != 1)
    events_df = parse_lines(lines_df.select("line_text")).withColumnRenamed(
        "id", "sensor_id"
    )
    return event_effects.summarize_climate_around_events(
        events_df.withColumn("sensor_id", col("sensor_id").cast("bigint")),
        _log(spark, data_dir),
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reports identical values."""
    return timelines.find_stuck_periods(_log(spark, data_dir))


def shared_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor IDs used by several devices at once, whose alerts cannot identify a building."""
    return feed_health.find_shared_sensor_ids(_log(spark, data_dir))


def reading_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden changes between a sensor's consecutive readings."""
    return timelines.jumps(_log(spark, data_dir))


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's readings to 30-second intervals, forward-filling short gaps."""
    return timelines.resample(_log(spark, data_dir))


def trailing_sensor_averages(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute one-minute trailing averages for each sensor."""
    return timelines.trailing_averages(_log(spark, data_dir), limits)


def reading_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each single-reading alert to its building's latest reading as of the alert time."""
    alert_messages_df = read_table(spark, data_dir, "reading_alert_messages")
    return timelines.join_alert_context(alert_messages_df, _log(spark, data_dir))


def approx_active_sensors(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Estimate distinct counts of reporting and alerting sensors per hour, day and week."""
    return summaries.estimate_active_sensors(_log(spark, data_dir), limits)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and humidity quantiles for each sensor."""
    return summaries.estimate_measure_quantiles(_log(spark, data_dir))


def co_alerting_sensor_groups(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find groups of sensors whose temperature breaches repeatedly start in the same minute."""
    return co_alerting.find_co_alerting_groups(_log(spark, data_dir), limits)


def calibrate_sensor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's temperature bias, controlling for the site-wide temperature."""
    return calibration.estimate_sensor_offsets(_log(spark, data_dir))


def fit_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's temperature drift relative to its peers."""
    return calibration.estimate_sensor_drift(_log(spark, data_dir))


def score_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for the latest day's readings against each sensor's baseline."""
    return anomalies.score_latest_day(_log(spark, data_dir))


def cluster_sensor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors by climate profile so that similar rooms can share rules."""
    return clustering.cluster_profiles(_log(spark, data_dir))


def forecast_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the site's average temperature five minutes ahead for the latest day."""
    return forecast.forecast_temperature(_log(spark, data_dir))


def predict_heat_alerts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Predict each sensor's risk of an imminent heat alert for each minute of the latest day."""
    return heat_risk.predict_heat_alerts(_log(spark, data_dir), limits)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")

"""Replay a snapshot through the window alert jobs."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from climalert.analytics.publications import simulate_publication_log
from climalert.operators.rules import RuleSet
from climalert.operators.window_alerts import ALERT_COLUMNS, decode
from climalert.plans.replay import Replay
from climalert.settings import Broker, Settings, Windows
from climalert.sources.snapshot import read_table
from climalert.streaming import service
from climalert.streaming import window_alerts as jobs
from climalert.streaming.runner import RunReport

Job = Callable[[SparkSession, Settings], RunReport]


def window_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's last batch: keyed JSON alerts for every window that matches a rule."""
    replay = _replay_with_rules(spark, data_dir)
    return _latest_messages(replay, jobs.publish_all_windows(spark, replay.settings))


def window_alert_console_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write window alerts to the console and return the last batch in full."""
    replay = _replay_with_rules(spark, data_dir)
    settings = replace(
        replay.settings, sink=replace(replay.settings.sink, kind="console")
    )
    return _latest_messages(replay, jobs.watch_on_console(spark, settings))


def window_alert_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's alerts before and after a restart from its checkpoint."""
    return _run_with_restarts(
        spark, _replay_with_rules(spark, data_dir), jobs.publish_all_windows
    )


def window_alert_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return append-mode alerts, each published once after the watermark closes its window."""
    replay = _replay_with_rules(spark, data_dir)
    jobs.publish_closed_windows(spark, replay.settings)
    return _published_alerts(replay).select(*ALERT_COLUMNS)


def append_alerts_late_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append-mode job across a restart.

    Open windows retain their state, and closed windows drop late data.
    """
    return _run_with_restarts(
        spark, _replay_with_rules(spark, data_dir), jobs.publish_closed_windows
    )


def clock_guarded_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append-mode job across a restart with a clock skew limit.

    Sensor clocks more than 10 seconds ahead cannot advance the watermark and close windows.
    """
    replay = _replay_with_rules(spark, data_dir)
    replay.settings = replace(replay.settings, windows=Windows(max_lead_seconds=10))
    return _run_with_restarts(spark, replay, jobs.publish_closed_windows)


def reload_rules_on_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append-mode job, then restart it with the draft rules, keeping open window state."""
    replay = Replay(spark, data_dir, "sensor_messages")
    reports = []
    for _, rule_table in zip(replay.two_deliveries(), ("alert_rules", "draft_rules")):
        replay.put_rules_in_force(rule_table)
        reports.append(jobs.publish_closed_windows(spark, replay.settings))
    return _alerts_by_run(replay, reports, "run_no")


def window_alert_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published after each of two deliveries, for updated windows only."""
    replay = _replay_with_rules(spark, data_dir)
    reports = [
        jobs.publish_touched_windows(spark, replay.settings)
        for _ in replay.two_deliveries()
    ]
    return _alerts_by_run(replay, reports, "delivery")


def window_alert_publication_log(
    spark: SparkSession,
    data_dir: str,
    records_per_trigger: int = Broker.records_per_trigger,
) -> DataFrame:
    """Simulate the messages the window alert job publishes per trigger with rate-limited input."""
    rules = RuleSet.of(read_table(spark, data_dir, "alert_rules"))
    records_df = read_table(spark, data_dir, "sensor_messages")
    return simulate_publication_log(records_df, rules, records_per_trigger)


def stream_hourly_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerting windows per completed hour and alert code."""
    settings = _replay_with_rules(spark, data_dir).settings
    jobs.digest_hours(spark, settings)
    return jobs.HOURLY_DIGEST.load(spark, settings).drop("writer", "batch")


def stream_route_all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the combined service and return the message count for each destination."""
    replay = _replay_with_rules(spark, data_dir)
    service.serve_all_alerts(spark, replay.settings)
    topics = replay.settings.topics
    destinations = {
        "window_alerts": service.compact_messages(
            replay.published(topics.window_alerts)
        ),
        "temperature_alerts": replay.published(topics.temperature_alerts),
        "humidity_alerts": replay.published(topics.humidity_alerts),
        "quarantine": service.QUARANTINE.load(spark, replay.settings),
    }
    count_dfs = [
        df.agg(lit(name).alias("destination"), count("*").alias("messages"))
        for name, df in destinations.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def readings_to_alerts_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run logged readings through the publisher, window alert job and reader; decode the alerts."""
    replay = _replay_with_rules(spark, data_dir, "sensor_readings")
    reports = service.run_chain(spark, replay.settings)
    return decode(service.last_texts(spark, replay.settings, reports)).select(
        *ALERT_COLUMNS
    )


def _replay_with_rules(
    spark: SparkSession, data_dir: str, table: str = "sensor_messages"
) -> Replay:
    replay = Replay(spark, data_dir, table)
    replay.put_rules_in_force()
    return replay


def _run_with_restarts(spark: SparkSession, replay: Replay, job: Job) -> DataFrame:
    """Run a job after each of two deliveries, then once more with no new input."""
    reports = [job(spark, replay.settings) for _ in replay.two_deliveries()]
    reports.append(job(spark, replay.settings))
    return _alerts_by_run(replay, reports, "run_no")


def _published_alerts(replay: Replay) -> DataFrame:
    return decode(replay.published(replay.settings.topics.window_alerts))


def _alerts_by_run(
    replay: Replay, reports: Sequence[RunReport], name: str
) -> DataFrame:
    """Return the published alerts, each with its 1-based run number in column ``name``."""
    runs = enumerate(reports, start=1)
    run_no = coalesce(
        *[when(col("batch") <= run.last_batch, number) for number, run in runs]
    )
    return _published_alerts(replay).select(run_no.alias(name), *ALERT_COLUMNS)


def _latest_messages(replay: Replay, report: RunReport) -> DataFrame:
    last_batch_df = _published_alerts(replay).where(col("batch") == report.last_batch)
    string_cols = [col(name).cast("string") for name in ("msg_key", "msg_value")]
    return last_batch_df.select(*string_cols, *ALERT_COLUMNS)

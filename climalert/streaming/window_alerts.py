"""Main streaming job: average sensor readings over sliding windows, match rules, publish alerts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    size,
    window,
    window_time,
)

from climalert.functions.times import exact_time, from_watermark_time, lenient_time
from climalert.operators import window_alerts
from climalert.operators.readings import TimeParser
from climalert.operators.rules import unpivot_averages
from climalert.operators.windows import closing_window_averages, window_averages
from climalert.settings import Endpoint, Settings
from climalert.sources.endpoints import open_sink
from climalert.sources.files import make_scratch_folder
from climalert.sources.tables import AppendOnlyTable
from climalert.streaming.inputs import read_sensor_stream, rules_in_force
from climalert.streaming.runner import StreamOutput, RunReport, run

CLOSING_TRIGGER_SECONDS = 30

HOURLY_DIGEST = AppendOnlyTable(
    "hourly_alert_digest",
    "hour_start timestamp_ntz, code string, windows bigint, first_window timestamp_ntz, "
    "last_window timestamp_ntz",
)


def publish_all_windows(spark: SparkSession, settings: Settings) -> RunReport:
    """Publish alerts for all windows on every trigger (complete mode), never dropping late data.

    Timestamps are parsed leniently. State and per-trigger output grow with the number of windows,
    so prefer ``publish_closed_windows`` or ``publish_touched_windows`` for long-running jobs.
    """
    averages_df = _stream_unwatermarked_averages(spark, settings, lenient_time)
    return run(
        settings,
        _build_alert_output("window_alerts", averages_df, settings, "complete"),
    )


def publish_closed_windows(spark: SparkSession, settings: Settings) -> RunReport:
    """Publish each window's alerts once, after the watermark passes its end (append mode)."""
    output = _build_alert_output(
        "closed_window_alerts",
        _stream_watermarked_averages(spark, settings),
        settings,
        "append",
    )
    return run(settings, replace(output, trigger_seconds=CLOSING_TRIGGER_SECONDS))


def publish_touched_windows(spark: SparkSession, settings: Settings) -> RunReport:
    """Publish alerts for the open windows updated by each trigger (update mode).

    Alerts are not retracted if a window's average later falls outside a rule's range.
    """
    output = _build_alert_output(
        "touched_window_alerts",
        _stream_watermarked_averages(spark, settings),
        settings,
        "update",
    )
    return run(settings, replace(output, trigger_seconds=CLOSING_TRIGGER_SECONDS))


def watch_on_console(spark: SparkSession, settings: Settings) -> RunReport:
    """Preview alerts for all windows on the console, always starting from the earliest record.

    Timestamps must match the exact format. Uses a temporary checkpoint and needs no alert topic.
    """
    settings = replace(
        settings,
        sink=settings.sink if settings.sink.kind == "console" else Endpoint("console"),
        checkpoint_root=make_scratch_folder(spark, "console"),
    )
    averages_df = _stream_unwatermarked_averages(spark, settings, exact_time)
    output = _build_alert_output(
        "console_window_alerts", averages_df, settings, "complete", preview=True
    )
    return run(settings, output)


def digest_hours(spark: SparkSession, settings: Settings) -> RunReport:
    """Append the number of alerting windows per completed hour and code to the digest table.

    Each window is assigned to the hour that contains its last instant.
    """
    matches_df = rules_in_force(spark, settings).matching_codes(
        unpivot_averages(_stream_watermarked_averages(spark, settings))
    )
    # Deduplicate, as both measures may fire a code in one window. An hour's windows bound the set.
    hourly_df = matches_df.groupBy(window(window_time("window"), "1 hour"), "code").agg(
        collect_set("window_start").alias("starts")
    )
    digest_df = hourly_df.select(
        from_watermark_time(col("window.start")).alias("hour_start"),
        "code",
        size("starts").alias("windows"),
        array_min("starts").alias("first_window"),
        array_max("starts").alias("last_window"),
    )
    return run(
        settings,
        StreamOutput(HOURLY_DIGEST.name, digest_df, HOURLY_DIGEST.at(settings).append),
    )


def _stream_unwatermarked_averages(
    spark: SparkSession, settings: Settings, parse_time: TimeParser
) -> DataFrame:
    readings_df = read_sensor_stream(spark, settings, parse_time)
    return window_averages(readings_df, "event_time", settings.windows)


def _stream_watermarked_averages(spark: SparkSession, settings: Settings) -> DataFrame:
    return closing_window_averages(
        read_sensor_stream(spark, settings), "event_time", settings.windows
    )


def _build_alert_output(
    name: str,
    averages_df: DataFrame,
    settings: Settings,
    output_mode: str,
    preview: bool = False,
) -> StreamOutput:
    rules = rules_in_force(averages_df.sparkSession, settings)
    messages_df = window_alerts.encode(
        rules.alerts(averages_df), settings.topics.window_alerts
    )
    sink = open_sink(settings, preview)
    return StreamOutput(
        name,
        messages_df.select("topic", "msg_key", "msg_value"),
        sink.send,
        output_mode,
    )

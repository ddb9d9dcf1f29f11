"""Streaming jobs that track per-sensor state."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    posexplode,
    session_window,
    struct,
)

from climalert.functions.measures import breaches_any_limit
from climalert.functions.numbers import integer_divide
from climalert.functions.times import (
    DAY,
    SECOND,
    from_watermark_time,
    from_micros,
    micros,
    seconds_interval,
)
from climalert.operators import readings
from climalert.operators.payloads import ARRIVAL_ORDER
from climalert.operators.rules import unpivot_averages
from climalert.operators.windows import (
    average_aggregations,
    measure_sums,
    with_watermark,
    with_averages,
)
from climalert.scaling.sequences import collapse_consecutive_runs
from climalert.session import session_options
from climalert.settings import Settings
from climalert.sources.tables import ChangelogTable, AppendOnlyTable
from climalert.streaming import horizon
from climalert.streaming.inputs import (
    read_sensor_stream,
    rules_in_force,
    sensor_records,
)
from climalert.streaming.runner import StreamOutput, RunReport, run

LATEST_READINGS = ChangelogTable(
    "sensor_latest",
    "sensor_id bigint, event_time timestamp_ntz, temperature int, humidity int, alerting boolean, "
    "msg_time timestamp_ntz, msg_partition int, msg_offset bigint",
    key=("sensor_id",),
)

PARTIAL_RUNS = ChangelogTable(
    "sensor_runs",
    "sensor_id bigint, window_start timestamp_ntz, first timestamp_ntz, last timestamp_ntz, "
    "readings bigint, t_sum bigint, h_sum bigint, t_count bigint, h_count bigint",
    key=("sensor_id", "window_start"),
)

FINISHED_RUNS = AppendOnlyTable(
    "finished_sensor_runs",
    "sensor_id bigint, run_start timestamp_ntz, run_end timestamp_ntz, readings bigint, "
    "t_avg double, h_avg double",
)

CONTACTS = ChangelogTable(
    "sensor_contacts",
    "sensor_id bigint, last_heard timestamp_ntz, messages bigint",
    key=("sensor_id",),
)

SENSOR_WINDOWS = ChangelogTable(
    "sensor_window_alerts",
    "sensor_id bigint, window_start timestamp_ntz, metric string, t_avg double, h_avg double, "
    "codes array<string>",
    key=("sensor_id", "window_start", "metric"),
)

# Merge sessions within each partition, so a high-volume sensor shuffles only a few rows.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def keep_latest_readings(spark: SparkSession, settings: Settings) -> RunReport:
    """Maintain a table of each sensor's latest reading and whether it breaches the limits."""
    table = LATEST_READINGS.at(settings)
    reading = struct("event_time", *ARRIVAL_ORDER, "temperature", "humidity")
    aggregated_df = (
        _read_readings_with_sensor_id(spark, settings)
        .groupBy("sensor_id")
        .agg(F.max(reading).alias("reading"))
    )
    latest_df = aggregated_df.select("sensor_id", "reading.*")
    latest_df = latest_df.withColumn("alerting", breaches_any_limit(settings.limits))
    return run(
        settings,
        StreamOutput(table.name, latest_df, table.append, "update", large_state=True),
    )


def summarise_runs(spark: SparkSession, settings: Settings) -> RunReport:
    """Maintain per-sensor partial aggregates, which ``reporting_runs`` merges into runs (sessions).

    Each covers a tumbling window no longer than the session gap, so it belongs to a single run
    regardless of late data. A trigger writes only the windows that received readings.
    """
    table = PARTIAL_RUNS.at(settings)
    gap_seconds = settings.waits.run_gap_seconds
    tumbling_windows = replace(
        settings.windows, length_seconds=gap_seconds, slide_seconds=gap_seconds
    )
    aggregations = {
        "first": F.min("event_time"),
        "last": F.max("event_time"),
        "readings": count("*"),
    }
    readings_df = _read_readings_with_sensor_id(spark, settings)
    partial_runs_df = horizon.window_summaries(
        readings_df,
        tumbling_windows,
        settings.stream,
        aggregations | measure_sums(),
        by=["sensor_id"],
    )
    return run(
        settings,
        StreamOutput(
            table.name, partial_runs_df, table.append, "update", large_state=True
        ),
    )


def reporting_runs(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return each sensor's runs, including open ones. A late reading may merge two runs."""
    sum_columns = ["readings", *measure_sums()]
    endpoints = posexplode(array(micros(col("first")), micros(col("last"))))
    endpoints_df = PARTIAL_RUNS.load(spark, settings).select(
        "sensor_id", *sum_columns, endpoints.alias("end", "at")
    )
    endpoints_df = endpoints_df.withColumns(
        {name: col(name) * col("end") for name in sum_columns}
    )
    gap_micros = settings.waits.run_gap_seconds * SECOND
    aggregations = dict.fromkeys(sum_columns, F.sum)
    runs_df = collapse_consecutive_runs(
        endpoints_df, ["sensor_id"], "at", DAY, gap_micros, summaries=aggregations
    )
    return with_averages(runs_df).select(
        "sensor_id",
        from_micros(col("run_first")).alias("run_start"),
        from_micros(col("run_last")).alias("run_end"),
        "readings",
        "t_avg",
        "h_avg",
    )


def store_finished_runs(spark: SparkSession, settings: Settings) -> RunReport:
    """Store each reporting run when its session window closes, keeping only open runs in state.

    A run closes after the session gap plus the watermark delay, which is the horizon if set and
    otherwise the windows' allowed lateness.
    """
    table = FINISHED_RUNS.at(settings)
    lateness_seconds = (
        settings.stream.horizon_seconds or settings.windows.lateness_seconds
    )
    watermark_settings = replace(settings.windows, lateness_seconds=lateness_seconds)
    gap_seconds = settings.waits.run_gap_seconds
    runs_df = (
        with_watermark(
            _read_readings_with_sensor_id(spark, settings),
            "event_time",
            watermark_settings,
        )
        .groupBy("sensor_id", session_window("instant", f"{gap_seconds} seconds"))
        .agg(*[expr.alias(name) for name, expr in average_aggregations().items()])
        .withColumn("run_start", from_watermark_time(col("session_window.start")))
        .withColumn(
            "run_end",
            from_watermark_time(col("session_window.end"))
            - seconds_interval(gap_seconds),
        )
    )
    with session_options(spark, _MERGE_BEFORE_SHUFFLE):
        return run(
            settings, StreamOutput(table.name, runs_df, table.append, large_state=True)
        )


def track_contacts(spark: SparkSession, settings: Settings) -> RunReport:
    """Maintain a table of each sensor's last message time, used by ``silent_sensors``.

    Records without a sensor ID are kept as one extra row, since they also advance the topic's
    latest timestamp.
    """
    table = CONTACTS.at(settings)
    contacts_df = (
        readings.decode_sensor_values(sensor_records(spark, settings))
        .groupBy("sensor_id")
        .agg(F.max("msg_time").alias("last_heard"), count("*").alias("messages"))
    )
    return run(
        settings,
        StreamOutput(table.name, contacts_df, table.append, "update", large_state=True),
    )


def silent_sensors(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return sensors past the inactivity timeout, measured against the topic's latest record."""
    contacts_df = CONTACTS.load(spark, settings)
    latest_msg_time = contacts_df.agg(F.max("last_heard")).scalar()
    inactivity_df = contacts_df.withColumn(
        "silence", micros(latest_msg_time) - micros(col("last_heard"))
    )
    exceeds_timeout = col("silence") > settings.waits.silence_seconds * SECOND
    return inactivity_df.where(col("sensor_id").isNotNull() & exceeds_timeout).select(
        "sensor_id",
        "last_heard",
        integer_divide(col("silence"), SECOND).alias("silent_seconds"),
        "messages",
    )


def match_sensor_windows(spark: SparkSession, settings: Settings) -> RunReport:
    """Apply the window rules to per-sensor averages and store the results for ``sensor_alerts``.

    An updated window is stored even if no rule matches, which retracts its earlier matches.
    """
    table = SENSOR_WINDOWS.at(settings)
    readings_df = _read_readings_with_sensor_id(spark, settings)
    averages_df = horizon.window_summaries(
        readings_df,
        settings.windows,
        settings.stream,
        average_aggregations(),
        by=["sensor_id"],
    )
    results_df = rules_in_force(spark, settings).with_codes(
        unpivot_averages(averages_df)
    )
    return run(
        settings,
        StreamOutput(table.name, results_df, table.append, "update", large_state=True),
    )


def sensor_alerts(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the current rule matches, one row per sensor, window, code and metric."""
    windows_df = SENSOR_WINDOWS.load(spark, settings)
    code = explode("codes").alias("code")
    return windows_df.select(
        "sensor_id", "window_start", code, "metric", "t_avg", "h_avg"
    )


def _read_readings_with_sensor_id(spark: SparkSession, settings: Settings) -> DataFrame:
    return read_sensor_stream(spark, settings).where(col("sensor_id").isNotNull())

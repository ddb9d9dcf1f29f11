"""Entry points that combine several jobs into one pipeline."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    max_by,
    struct,
)

from climalert.batch.publish import publish_readings
from climalert.functions.times import epoch_hour
from climalert.operators import readings, window_alerts
from climalert.operators.rules import MaterializedRules
from climalert.operators.windows import (
    measure_sums,
    aggregate_by_window,
    window_end,
    with_averages,
)
from climalert.session import cached
from climalert.settings import Settings
from climalert.sources.endpoints import open_sink
from climalert.sources.folders import FolderTopics
from climalert.sources.quarantine import quarantine_table, drop_raw_value_if_valid
from climalert.sources.tables import Batch, AppendOnlyTable
from climalert.streaming.alert_topic import read_alerts
from climalert.streaming.inputs import rules_in_force, sensor_records
from climalert.streaming.reading_alerts import build_alert_messages
from climalert.streaming.runner import StreamOutput, RunReport, get_checkpoint_path, run
from climalert.streaming.window_alerts import publish_all_windows

STREAM_NAME = "service"

# Each batch appends the sums and alert keys of the windows it updated.
_WINDOW_VERSIONS = AppendOnlyTable(
    "windows",
    "window_start timestamp_ntz, t_sum bigint, h_sum bigint, t_count bigint, h_count bigint, "
    "keys array<string>, hour bigint",
    ("hour",),
)

QUARANTINE = quarantine_table("service_quarantine")


def serve_all_alerts(spark: SparkSession, settings: Settings) -> RunReport:
    """Run window alerts, single-reading alerts and the quarantine, decoding the topic only once.

    Window alerts are intended for a compacted topic. Their keys are deterministic, so a window
    updated by late readings replaces its earlier messages, and an alert that no longer applies is
    retracted with a tombstone (same key, null value).
    """
    rules = rules_in_force(spark, settings)
    sink = open_sink(settings)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            sink.send(build_alert_messages(batch_df, settings), batch)
            QUARANTINE.at(settings).append(readings.split_malformed(batch_df)[1], batch)
            _update_windows(batch_df, batch, rules, settings)

    decoded_df = drop_raw_value_if_valid(
        readings.decode(sensor_records(spark, settings))
    )
    return run(
        settings, StreamOutput(STREAM_NAME, decoded_df.drop("time_text"), write_batch)
    )


def compact_messages(records_df: DataFrame) -> DataFrame:
    """Simulate log compaction: keep the latest message per key and drop tombstoned keys."""
    latest_value = max_by("msg_value", struct("msg_time", "msg_offset")).alias(
        "msg_value"
    )
    return (
        records_df.groupBy("msg_key")
        .agg(latest_value)
        .where(col("msg_value").isNotNull())
    )


def run_chain(spark: SparkSession, settings: Settings) -> dict[str, RunReport]:
    """Publish the reading log, run the window alert job on it, and read its alerts back.

    The three jobs exchange data through the sink's topics, and each drains before the next starts.
    """
    settings = replace(
        settings, source=settings.sink, stream=replace(settings.stream, drain=True)
    )
    publish_readings(spark, settings)
    return {
        "window_alerts": publish_all_windows(spark, settings),
        "alert_reader": read_alerts(spark, settings),
    }


def last_texts(
    spark: SparkSession, settings: Settings, reports: dict[str, RunReport]
) -> DataFrame:
    """Return the reader's output for the last alert batch of a ``run_chain`` on folder topics."""
    folder_topics = FolderTopics(settings.sink.path)
    topic_names = settings.topics
    is_last_batch = col("batch") == reports["window_alerts"].last_batch
    last_batch_df = folder_topics.read(spark, topic_names.window_alerts).where(
        is_last_batch
    )
    texts_df = folder_topics.read(spark, topic_names.alert_texts)
    return texts_df.where(
        col("msg_offset") >= last_batch_df.agg(F.min("msg_offset")).scalar()
    )


def _update_windows(
    decoded_df: DataFrame, batch: Batch, rules: MaterializedRules, settings: Settings
) -> None:
    """Merge a batch into the window state and publish the resulting alerts and tombstones.

    Only the affected hour partitions are read or written.
    """
    versions_table = _WINDOW_VERSIONS.under(get_checkpoint_path(settings, STREAM_NAME))
    sums = measure_sums()
    hour_column = epoch_hour(col("window_start")).alias("hour")
    with cached(
        aggregate_by_window(decoded_df, "event_time", settings.windows, sums)
    ) as batch_sums_df:
        affected_hours = batch_sums_df.agg(collect_set(hour_column)).first()[0]
        previous_state_df = (
            versions_table.read_only(decoded_df.sparkSession, affected_hours)
            .where(col("batch") < batch.number)
            .join(batch_sums_df, "window_start", "left_semi")
            .groupBy("window_start")
            .agg(*[max_by(name, "batch").alias(name) for name in (*sums, "keys")])
        )
        totals_df = (
            batch_sums_df.unionByName(previous_state_df, allowMissingColumns=True)
            .groupBy("window_start")
            .agg(
                *[F.sum(name).alias(name) for name in sums],
                F.max("keys").alias("old_keys")
            )
        )
        with cached(totals_df), cached(
            _build_window_messages(totals_df, rules, settings)
        ) as messages_df:
            alert_keys_df = messages_df.groupBy("window_start").agg(
                collect_list("msg_key").alias("keys")
            )
            new_state_df = totals_df.join(alert_keys_df, "window_start", "left")
            retracted_keys = array_except("old_keys", coalesce("keys", array()))
            topic = lit(settings.topics.window_alerts).alias("topic")
            tombstones_df = new_state_df.select(
                topic, explode(retracted_keys).alias("msg_key")
            )
            changes_df = messages_df.unionByName(
                tombstones_df, allowMissingColumns=True
            )
            open_sink(settings).send(changes_df, batch)
            versions_table.append(
                new_state_df.select("*", hour_column).hint("rebalance", "hour"), batch
            )


def _build_window_messages(
    totals_df: DataFrame, rules: MaterializedRules, settings: Settings
) -> DataFrame:
    averages_df = with_averages(totals_df.drop("old_keys")).select(
        "*", window_end(settings.windows)
    )
    # Number the rules that share a code so that each gets a distinct message key.
    window_spec = Window.partitionBy(
        "window_start", "metric", coalesce("code", lit(""))
    )
    row_number = F.row_number().over(window_spec.orderBy("message"))
    alerts_df = rules.alerts(averages_df).withColumn("number", row_number)
    key = window_alerts.idempotency_key("number")
    messages_df = window_alerts.encode(alerts_df, settings.topics.window_alerts, key)
    return messages_df.select("window_start", "msg_key", "topic", "msg_value")

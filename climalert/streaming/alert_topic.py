"""Streaming jobs that consume the window alert topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from climalert.operators import window_alerts
from climalert.operators.payloads import ARRIVAL_ORDER
from climalert.session import cached
from climalert.settings import Settings
from climalert.sources.endpoints import open_sink, open_source
from climalert.sources.quarantine import quarantine_table, drop_raw_value_if_valid
from climalert.sources.tables import Batch, PartitionedTable
from climalert.streaming.runner import StreamOutput, RunReport, run

log = logging.getLogger(__name__)

MALFORMED_ALERTS = quarantine_table("unreadable_alerts")
INVALID_ALERTS = quarantine_table("unusable_alerts")

_ALERT_KEY = ("alert_date", "window_start", "window_end", "code")
_VERSION_COLUMNS = (
    "last_sent",
    "last_partition",
    "last_offset",
    "t_avg",
    "h_avg",
    "message",
)

LATEST_ALERTS = PartitionedTable(
    "latest_window_alerts",
    "window_start timestamp_ntz, window_end timestamp_ntz, t_avg double, h_avg double, "
    "code string, message string, copies bigint, first_sent timestamp_ntz, "
    "last_sent timestamp_ntz, last_partition int, last_offset bigint, "
    "merged_batch string, merged_copies bigint, alert_date date",
    ("alert_date",),
)


def read_alerts(spark: SparkSession, settings: Settings) -> RunReport:
    """Forward each window alert's text to the sink; quarantine and report non-text payloads."""
    sink = open_sink(settings)
    quarantine = MALFORMED_ALERTS.at(settings)

    def write_batch(records: DataFrame, batch: Batch) -> None:
        with cached(records):
            decoded_df = window_alerts.with_alert_text(records)
            messages = decoded_df.where(col("problem").isNull()).select(
                lit(settings.topics.alert_texts).alias("topic"),
                col("msg_key").cast("string"),
                col("alert_text").alias("msg_value"),
                "msg_partition",
                "msg_offset",
            )
            sink.send(messages, batch)
            malformed_df = decoded_df.where(col("problem").isNotNull())
            if count := malformed_df.count():
                quarantine.append(
                    malformed_df.withColumnRenamed("problem", "reason"), batch
                )
                log.warning(
                    "%d unreadable alerts were set aside in %s", count, quarantine.path
                )

    return run(
        settings,
        StreamOutput("alert_reader", _read_alert_stream(spark, settings), write_batch),
    )


def compact_alerts(spark: SparkSession, settings: Settings) -> RunReport:
    """Upsert the latest alert for each window and code, with the number of times it was sent."""
    table = LATEST_ALERTS.at(settings)
    quarantine = INVALID_ALERTS.at(settings)

    def write_batch(alerts: DataFrame, batch: Batch) -> None:
        batch_key = f"{batch.writer}/{batch.number}"
        with cached(alerts):
            quarantine.append(alerts.where(col("reason").isNotNull()), batch)
            changes = _get_latest_versions(
                alerts.where(col("reason").isNull()), batch_key
            )
            table.upsert(changes, lambda df: _merge_versions(df, batch_key))

    decoded_df = drop_raw_value_if_valid(
        window_alerts.decode(_read_alert_stream(spark, settings))
    )
    return run(
        settings, StreamOutput(table.name, decoded_df.drop("processed_at"), write_batch)
    )


def _read_alert_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    return open_source(settings).stream(spark, settings.topics.window_alerts)


def _get_latest_versions(alerts: DataFrame, batch_key: str) -> DataFrame:
    versions = alerts.withColumnsRenamed(dict(zip(ARRIVAL_ORDER, _VERSION_COLUMNS)))
    return (
        versions.withColumn("alert_date", col("window_start").cast("date"))
        .groupBy(*_ALERT_KEY)
        .agg(
            F.max(struct(*_VERSION_COLUMNS)).alias("latest"),
            F.min("last_sent").alias("first_sent"),
            F.count("*").alias("copies"),
        )
        .select("*", "latest.*")
        .withColumns({"merged_batch": lit(batch_key), "merged_copies": col("copies")})
    )


def _merge_versions(df: DataFrame, batch_key: str) -> DataFrame:
    """Merge versions per key, tracking the last batch's count so replays do not double-count."""
    batch_copies = when(
        col("merged_batch") == batch_key, col("merged_copies")
    ).otherwise(0)
    return (
        df.groupBy(*_ALERT_KEY)
        .agg(
            F.max(struct(*_VERSION_COLUMNS)).alias("latest"),
            F.min("first_sent").alias("first_sent"),
            (F.sum(col("copies") - batch_copies) + F.max(batch_copies)).alias("copies"),
            F.max(batch_copies).alias("merged_copies"),
        )
        .select("*", "latest.*", lit(batch_key).alias("merged_batch"))
    )

"""Streaming jobs that clean the sensor topic, write it to tables and monitor its latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    percentile_approx,
)

from climalert.functions.numbers import QUANTILE_ACCURACY
from climalert.functions.times import lenient_time, period_start, seconds_between
from climalert.operators import readings
from climalert.operators.payloads import retry_fingerprint
from climalert.operators.windows import average_aggregations
from climalert.session import cached
from climalert.settings import Settings
from climalert.sources.endpoints import open_sink
from climalert.sources.quarantine import quarantine_table, drop_raw_value_if_valid
from climalert.sources.tables import Batch, AppendOnlyTable, PartitionedTable
from climalert.streaming import horizon
from climalert.streaming.inputs import read_sensor_stream, sensor_records
from climalert.streaming.runner import StreamOutput, RunReport, run

_READING_SCHEMA = (
    "sensor_id bigint, event_time timestamp_ntz, temperature int, humidity int"
)

ARCHIVE = AppendOnlyTable(
    "reading_archive",
    f"msg_key binary, msg_partition int, msg_offset bigint, msg_time timestamp_ntz, {_READING_SCHEMA}, "
    "event_date date",
    ("event_date",),
)
ARCHIVE_QUARANTINE = quarantine_table("reading_archive_quarantine")

UNIQUE_READINGS = AppendOnlyTable(
    "unique_readings", f"msg_key binary, {_READING_SCHEMA}"
)

WINDOW_AVERAGES = PartitionedTable(
    "window_averages",
    "window_start timestamp_ntz, window_end timestamp_ntz, t_avg double, h_avg double, "
    "readings bigint, first_delivery int, last_delivery int, window_date date",
    ("window_date",),
)

DELIVERY_DELAYS = PartitionedTable(
    "delivery_delays",
    "hour_start timestamp_ntz, readings bigint, max_delay double, "
    "p50 double, p95 double, p99 double, msg_date date",
    ("msg_date",),
)

_DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def normalise_feed(spark: SparkSession, settings: Settings) -> RunReport:
    """Republish every reading with a parseable timestamp in the canonical format.

    Downstream jobs then see the same valid readings whether they parse timestamps strictly or
    leniently. Message keys are preserved; fractional seconds and undeclared fields are dropped.
    """
    parsed_df = read_sensor_stream(spark, settings, lenient_time)
    renamed_df = parsed_df.withColumnRenamed("event_time", "reading_time")
    messages_df = readings.encode(
        renamed_df, settings.topics.normalised_readings, col("msg_key")
    )
    messages_df = messages_df.select(
        "topic", "msg_key", "msg_value", "msg_partition", "msg_offset"
    )
    return run(
        settings, StreamOutput("normalised_feed", messages_df, open_sink(settings).send)
    )


def archive_readings(spark: SparkSession, settings: Settings) -> RunReport:
    """Archive each parsed reading once, partitioned by date, and quarantine malformed records."""
    archive = ARCHIVE.at(settings)
    quarantine = ARCHIVE_QUARANTINE.at(settings)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            valid_df, malformed_df = readings.split_malformed(batch_df)
            archive.append(
                valid_df.withColumn("event_date", col("event_time").cast("date")), batch
            )
            quarantine.append(malformed_df, batch)

    decoded_df = drop_raw_value_if_valid(
        readings.decode(sensor_records(spark, settings))
    )
    return run(
        settings, StreamOutput(archive.name, decoded_df.drop("time_text"), write_batch)
    )


def drop_retries(spark: SparkSession, settings: Settings) -> RunReport:
    """Deduplicate producer retries, however frequent or late, and store each reading once.

    A retry has identical key and value bytes. Readings without a key are always kept.
    """
    table = UNIQUE_READINGS.at(settings)
    partition_offset = concat_ws("/", "msg_partition", "msg_offset").cast("binary")
    dedup_key = coalesce(retry_fingerprint(), partition_offset)
    keyed_df = read_sensor_stream(spark, settings).withColumn("identity", dedup_key)
    columns = (
        "msg_key",
        "identity",
        "sensor_id",
        "event_time",
        "temperature",
        "humidity",
    )
    deduplicated_df = horizon.deduplicate_stream(keyed_df, columns, settings.stream)
    return run(
        settings,
        StreamOutput(
            table.name, deduplicated_df, table.append, "update", large_state=True
        ),
    )


def keep_window_averages(spark: SparkSession, settings: Settings) -> RunReport:
    """Upsert the current window averages into a table, including late readings.

    Each trigger is one delivery, numbered from 1. Each row records the first and last delivery
    that updated it.
    """
    table = WINDOW_AVERAGES.at(settings)

    def merge_versions(df: DataFrame) -> DataFrame:
        value_columns = ("t_avg", "h_avg", "readings", "last_delivery")
        return df.groupBy("window_date", "window_start", "window_end").agg(
            F.min("first_delivery").alias("first_delivery"),
            *[max_by(name, "last_delivery").alias(name) for name in value_columns],
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        delivery = lit(batch.number + 1)
        window_date = col("window_start").cast("date")
        metadata_columns = {
            "first_delivery": delivery,
            "last_delivery": delivery,
            "window_date": window_date,
        }
        table.upsert(batch_df.withColumns(metadata_columns), merge_versions)

    averages_df = horizon.window_summaries(
        read_sensor_stream(spark, settings),
        settings.windows,
        settings.stream,
        average_aggregations(),
    )
    return run(settings, StreamOutput(table.name, averages_df, write_batch, "update"))


def track_delays(spark: SparkSession, settings: Settings) -> RunReport:
    """Track approximate quantiles of the delay from event time to send time, per send hour.

    State is one mergeable sketch per hour, whose size is nearly independent of the reading count.
    """
    table = DELIVERY_DELAYS.at(settings)
    delays_df = read_sensor_stream(spark, settings).select(
        period_start("msg_time", "1 hour").alias("hour_start"),
        seconds_between(col("event_time"), col("msg_time")).alias("delay"),
    )
    hourly_df = delays_df.groupBy("hour_start").agg(
        count("*").alias("readings"),
        F.max("delay").alias("max_delay"),
        percentile_approx(
            "delay", [*_DELAY_QUANTILES.values()], QUANTILE_ACCURACY
        ).alias("at"),
    )
    quantiles = {name: col("at")[index] for index, name in enumerate(_DELAY_QUANTILES)}
    hourly_df = hourly_df.withColumns(
        {**quantiles, "msg_date": col("hour_start").cast("date")}
    )

    def merge_by_max_count(df: DataFrame) -> DataFrame:
        value_columns = ("readings", "max_delay", *quantiles)
        grouped = df.groupBy("msg_date", "hour_start")
        return grouped.agg(
            *[max_by(name, "readings").alias(name) for name in value_columns]
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert(batch_df, merge_by_max_count)

    return run(settings, StreamOutput(table.name, hourly_df, write_batch, "update"))

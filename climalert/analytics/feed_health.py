"""Data quality reports for the topics and the sensors that produce to them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import StringType

from climalert.analytics.logs import filter_with_sensor_and_time, filter_not_null
from climalert.functions.measures import METRICS
from climalert.functions.numbers import floor_to
from climalert.functions.plain_json import has_plain_layout
from climalert.functions.strict_json import infer_field_types
from climalert.functions.times import period_start, seconds_between
from climalert.operators import readings
from climalert.operators.payloads import retry_fingerprint, with_column_computed_once
from climalert.scaling.ranks import percentile_rank, values_at_ranks
from climalert.scaling.sequences import OFFSET_BLOCK_SIZE
from climalert.schemas import READING_PAYLOAD_SCHEMA
from climalert.sources.files import materialize


def audit_offsets(
    tables: Mapping[str, DataFrame], block_size: int = OFFSET_BLOCK_SIZE
) -> DataFrame:
    """Report volume, offset gaps and out-of-order timestamps per table, topic and partition.

    Each record starts as a single-offset range. The same step merges records into blocks and then
    blocks into partitions, comparing the start of each range with the end of the previous one.
    """
    partition_keys = ["source_table", "topic", "msg_partition"]

    def merge_ranges(ranges: DataFrame, *extra_keys: str) -> DataFrame:
        offset_window = Window.partitionBy(*partition_keys, *extra_keys).orderBy(
            "first_offset"
        )
        boundary_checks = {
            "hole": col("first_offset") - 1 > lag("last_offset").over(offset_window),
            "reversal": col("first_time") < lag("last_time").over(offset_window),
        }
        return (
            ranges.withColumns(boundary_checks)
            .groupBy(*partition_keys, *extra_keys)
            .agg(
                F.sum("records").alias("records"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
                min_by("first_time", "first_offset").alias("first_time"),
                max_by("last_time", "last_offset").alias("last_time"),
                (F.sum("holes") + count_if("hole")).alias("holes"),
                (F.sum("time_reversals") + count_if("reversal")).alias(
                    "time_reversals"
                ),
                F.sum("value_bytes").alias("value_bytes"),
            )
        )

    tagged_tables = [
        df.withColumn("source_table", lit(name)) for name, df in tables.items()
    ]
    record_ranges = reduce(DataFrame.unionByName, tagged_tables).select(
        *partition_keys,
        floor_to(col("msg_offset"), block_size).alias("block"),
        lit(1).alias("records"),
        *[col("msg_offset").alias(name) for name in ("first_offset", "last_offset")],
        *[col("msg_time").alias(name) for name in ("first_time", "last_time")],
        *[lit(0).alias(name) for name in ("holes", "time_reversals")],
        coalesce(octet_length("msg_value"), lit(0)).alias("value_bytes"),
    )
    missing_offsets = col("last_offset") - col("first_offset") + 1 - col("records")
    return merge_ranges(merge_ranges(record_ranges, "block")).select(
        *partition_keys,
        "records",
        "first_offset",
        "last_offset",
        "holes",
        missing_offsets.alias("missing_offsets"),
        "time_reversals",
        "value_bytes",
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Profile observed top-level JSON fields and types, with counts and first/last seen times."""
    expected_fields = array(
        *[
            struct(
                lit(field.name).alias("field_name"),
                lit("string" if field.dataType == StringType() else "integer").alias(
                    "json_type"
                ),
            )
            for field in READING_PAYLOAD_SCHEMA
        ]
    )
    payload = col("msg_value")
    is_plain = has_plain_layout(payload, READING_PAYLOAD_SCHEMA)
    return (
        with_column_computed_once(
            records,
            "fields",
            when(is_plain, expected_fields).otherwise(infer_field_types(payload)),
        )
        .select("msg_time", inline("fields"))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("records"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn(
            "expected",
            array_contains(expected_fields, struct("field_name", "json_type")),
        )
    )


def summarize_feed_quality(records: DataFrame) -> DataFrame:
    """Report messages, retries, invalid times and measures, and median send delay per sensor."""
    is_incomplete = col("temperature").isNull() | col("humidity").isNull()
    message_stats = filter_not_null(readings.decode(records), "sensor_id").select(
        "sensor_id",
        retry_fingerprint().alias("fingerprint"),
        seconds_between(col("event_time"), col("msg_time")).alias("delay"),
        lit(1).alias("messages"),
        is_incomplete.cast("int").alias("bad_measures"),
    )
    message_stats = materialize(message_stats)
    fingerprint_counts = (
        filter_not_null(message_stats, "fingerprint")
        .groupBy("sensor_id", "fingerprint")
        .count()
    )
    retries = fingerprint_counts.groupBy("sensor_id").agg(
        F.sum(col("count") - 1).alias("retries")
    )
    ranks = {"median_delay": percentile_rank(50)}
    sum_columns = ["messages", "bad_measures"]
    sensor_stats = values_at_ranks(
        message_stats, ["sensor_id"], "delay", 1, ranks, sum_columns
    )
    return sensor_stats.join(retries, "sensor_id", "left").select(
        "sensor_id",
        "messages",
        coalesce("retries", lit(0)).alias("retries"),
        (col("messages") - col("size")).alias("bad_times"),
        "bad_measures",
        "median_delay",
    )


def find_heavy_hitter_sensors(
    records: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find sensors that send at least ``min_share`` of all records with a sensor id.

    Map-side partial aggregation makes exact counts as cheap as a sketch would be.
    """
    sensor_records = filter_not_null(
        readings.decode_sensor_values(records), "sensor_id"
    )
    counts = sensor_records.groupBy("sensor_id").agg(count("*").alias("messages"))
    counts_with_total = counts.withColumn(
        "total_messages", counts.agg(F.sum("messages")).scalar()
    )
    return counts_with_total.where(col("messages") / col("total_messages") >= min_share)


def reconcile_log_with_topic(log: DataFrame, records: DataFrame) -> DataFrame:
    """Count log-only, topic-only, matching and mismatched seconds per sensor and date."""
    event_second = period_start("reading_time", "1 second").alias("event_time")
    log_readings = filter_with_sensor_and_time(log).select(
        "sensor_id", event_second, *METRICS, lit(True).alias("from_log")
    )
    topic_readings = filter_not_null(
        readings.good_readings(records), "sensor_id"
    ).withColumn("from_log", lit(False))
    in_log = col("in_log")
    in_topic = col("in_topic")
    comparison = (
        log_readings.unionByName(topic_readings.select(*log_readings.columns))
        .groupBy("sensor_id", "event_time", *METRICS)
        .agg(
            bool_or("from_log").alias("in_log"),
            bool_or(~col("from_log")).alias("in_topic"),
        )
        .groupBy("sensor_id", "event_time")
        .agg(
            bool_or(in_log).alias("in_log"),
            bool_or(in_topic).alias("in_topic"),
            bool_and(in_log & in_topic).alias("agree"),
        )
    )
    return comparison.groupBy(
        "sensor_id", col("event_time").cast("date").alias("reading_date")
    ).agg(
        count_if(~in_topic).alias("log_only"),
        count_if(~in_log).alias("topic_only"),
        count_if("agree").alias("agreeing"),
        count_if(in_log & in_topic & ~col("agree")).alias("differing"),
    )


def find_shared_sensor_ids(log: DataFrame) -> DataFrame:
    """Find sensor ids with conflicting values in the same second, which suggests multiple devices.

    An id with a high ``conflict_share`` is shared by several devices, so its alerts do not identify
    a building. ``most_values`` is a lower bound on the number of devices using the id.
    """
    reading_second = period_start("reading_time", "1 second").alias("second")
    distinct_count = col("values")
    return (
        filter_not_null(filter_with_sensor_and_time(log), *METRICS)
        .groupBy("sensor_id", reading_second)
        .agg(count_distinct(*METRICS).alias("values"))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("seconds"),
            count_if(distinct_count > 1).alias("conflicting_seconds"),
            F.max(distinct_count).alias("most_values"),
        )
        .where(col("conflicting_seconds") > 0)
        .withColumn("conflict_share", col("conflicting_seconds") / col("seconds"))
    )

"""Throttle alerts: each notification suppresses further alerts for a cooldown period.

Whether an alert notifies depends on the previous notification, so each (topic, building) key must
be evaluated in order from its first alert. Keys with few distinct timestamps are scanned as one
sorted array. Hot keys keep one row per timestamp: each is linked to the first timestamp after its
cooldown, and the links are traversed by pointer jumping, so no task holds an entire hot key.

The functions process one batch at a time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    max_by,
    posexplode,
    sort_array,
    when,
)

from climalert.functions.numbers import floor_to
from climalert.functions.times import SECOND, from_micros, micros
from climalert.scaling.chains import find_reachable
from climalert.scaling.lookups import Lookup, is_broadcastable
from climalert.scaling.sequences import with_following_min
from climalert.sources.files import Workspace, materialize

COOLDOWN_KEYS = ("topic", "building_id")
NOTIFICATION_SCHEMA = (
    "topic string, building_id bigint, notified_at timestamp_ntz, suppressed bigint"
)

# Maximum number of timestamps collected into a single array.
STEPS_PER_TASK = 50_000


def count_alerts(alerts: DataFrame, state: DataFrame) -> DataFrame:
    """Count ``alerts`` per topic, building and distinct timestamp ``at``.

    ``state`` holds each key's latest notification from previous batches. It is included as the
    key's first alert, with a count covering itself and the alerts it suppressed. Late alerts that
    predate this notification are counted as suppressed by it.
    """
    new_counts = alerts.groupBy(*COOLDOWN_KEYS, "msg_time").agg(
        count("*").alias("alerts")
    )
    new_counts = new_counts.join(state, list(COOLDOWN_KEYS), "left").select(
        *COOLDOWN_KEYS, greatest("msg_time", "notified_at").alias("time"), "alerts"
    )
    previous_counts = state.select(*COOLDOWN_KEYS, "notified_at", col("suppressed") + 1)
    return (
        new_counts.union(previous_counts)
        .groupBy(*COOLDOWN_KEYS, micros(col("time")).alias("at"))
        .agg(F.sum("alerts").alias("alerts"))
    )


def apply_cooldown(
    alert_counts: DataFrame, wait_seconds: int, steps_per_task: int = STEPS_PER_TASK
) -> DataFrame:
    """Return the alerts that trigger a notification, each with its ``suppressed`` count.

    ``alert_counts`` is scanned multiple times.
    """
    cooldown = wait_seconds * SECOND
    notifications = _find_notification_times(
        alert_counts.select(*COOLDOWN_KEYS, "at"), cooldown, steps_per_task
    )

    # A cooldown overlaps at most two buckets of its own length, so bucketing allows an equi-join.
    bucket = floor_to(col("notified"), cooldown)
    intervals = notifications.withColumn(
        "slot", explode(array(bucket, bucket + cooldown))
    )
    return (
        alert_counts.withColumn("slot", floor_to(col("at"), cooldown))
        .join(intervals, [*COOLDOWN_KEYS, "slot"])
        .where((col("at") - col("notified")).between(0, cooldown - 1))
        .groupBy(*COOLDOWN_KEYS, from_micros(col("notified")).alias("notified_at"))
        .agg((F.sum("alerts") - 1).alias("suppressed"))
    )


def get_latest_notifications(notifications: DataFrame) -> DataFrame:
    """Return each key's latest notification, whose cooldown may extend into the next batch."""
    return notifications.groupBy(*COOLDOWN_KEYS).agg(
        F.max("notified_at").alias("notified_at"),
        max_by("suppressed", "notified_at").alias("suppressed"),
    )


def _find_notification_times(
    times: DataFrame, cooldown: int, steps_per_task: int
) -> DataFrame:
    key_stats = (
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        count("*").alias("steps"),
    )
    hot_keys = (
        times.groupBy(*COOLDOWN_KEYS)
        .agg(*key_stats)
        .where(col("steps") > steps_per_task)
    )
    hot_key_count, max_span = hot_keys.agg(
        count("*"), F.max(col("last") - col("first"))
    ).first()
    if not hot_key_count:
        return _select_by_sequential_scan(times, cooldown)
    lookup = Lookup(
        hot_keys.select(*COOLDOWN_KEYS, "first"), is_broadcastable(hot_key_count)
    )
    regular = lookup.join_to(times, COOLDOWN_KEYS, "left_anti")
    skewed = lookup.join_to(times, COOLDOWN_KEYS)
    return _select_by_sequential_scan(regular, cooldown).union(
        _select_by_pointer_jumping(skewed, cooldown, max_span // cooldown + 1)
    )


def _select_by_sequential_scan(times: DataFrame, cooldown: int) -> DataFrame:
    def append_if_due(acc: Column, timestamp: Column) -> Column:
        cooldown_elapsed = timestamp >= element_at(acc, -1) + cooldown
        return when(cooldown_elapsed, array_append(acc, timestamp)).otherwise(acc)

    times_by_key = times.groupBy(*COOLDOWN_KEYS).agg(
        sort_array(collect_list("at")).alias("times")
    )
    notification_times = aggregate("times", F.slice("times", 1, 1), append_if_due)
    return times_by_key.select(
        *COOLDOWN_KEYS, explode(notification_times).alias("notified")
    )


def _select_by_pointer_jumping(
    times: DataFrame, cooldown: int, max_chain_length: int
) -> DataFrame:
    """Select notification times by following links from each key's first timestamp.

    Each timestamp is exploded into two rows: a link target at the timestamp itself, and a probe at
    the last microsecond of its cooldown that looks up the next target.
    """
    timestamp = col("at")
    endpoints = times.select(
        "*",
        posexplode(array(timestamp, timestamp + cooldown - 1)).alias("asks", "place"),
    )
    endpoints = endpoints.withColumn("offered", when(col("asks") == 0, timestamp))
    linked = with_following_min(
        endpoints, "jump", col("offered"), COOLDOWN_KEYS, "place", SECOND
    )
    links = linked.where(col("asks") == 1).select(
        *COOLDOWN_KEYS,
        timestamp.alias("node"),
        "jump",
        (timestamp == col("first")).alias("reached"),
    )
    with Workspace(times.sparkSession) as workspace:
        reachable = find_reachable(links, COOLDOWN_KEYS, max_chain_length, workspace)
        return materialize(
            reachable.select(*COOLDOWN_KEYS, col("node").alias("notified"))
        )

"""Detect temperature incidents with hysteresis, emitting one raise and one clear per incident.

This is a per-sensor state machine, but evaluating it sequentially would put all readings of a
high-volume sensor in one task. The state depends only on the latest reading beyond either
threshold, so it is computed with block-wise running maxima instead. The functions process one
batch at a time.

The state carried between batches has one row per sensor: ``sensor_id``, its latest ``event_time``
and whether an incident is ``raised``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from climalert.functions.measures import null_as_false, is_too_hot
from climalert.functions.times import HOUR, micros
from climalert.operators.payloads import ARRIVAL_ORDER
from climalert.scaling.sequences import with_running_max, with_following_min
from climalert.settings import Limits

SENSOR_STATE_SCHEMA = "sensor_id bigint, event_time timestamp_ntz, raised boolean"


def deduplicate_by_arrival(
    readings: DataFrame, states: DataFrame, limits: Limits
) -> DataFrame:
    """Keep the earliest-arriving reading per sensor and event time, as the struct ``first``.

    Each row in ``states`` is treated as a reading that arrived before all others. ``first.raised``
    is the reading's target state, or null between the two thresholds.
    """
    should_clear = col("temperature") <= limits.clear_temperature
    classified = readings.dropna(subset=["sensor_id", "temperature"]).select(
        "sensor_id",
        "event_time",
        *ARRIVAL_ORDER,
        "temperature",
        when(is_too_hot(limits), True).when(should_clear, False).alias("raised"),
    )
    return (
        classified.unionByName(states, allowMissingColumns=True)
        .groupBy("sensor_id", "event_time")
        .agg(F.min(struct(*ARRIVAL_ORDER, "temperature", "raised")).alias("first"))
        .withColumn("at", micros(col("event_time")))
    )


def drop_out_of_order(deduplicated: DataFrame) -> DataFrame:
    """Drop readings that arrived after one from the same sensor with a later event time."""
    with_later_arrival = with_following_min(
        deduplicated, "rival", col("first"), ["sensor_id"], "at", HOUR
    )
    in_order = with_later_arrival.where(
        col("rival").isNull() | (col("first") < col("rival"))
    )
    return in_order.select(
        "sensor_id", "event_time", "at", "first.temperature", "first.raised"
    )


def detect_transitions(in_order: DataFrame) -> DataFrame:
    """Return the in-order readings that change their sensor's state. The initial state is clear."""
    triggers = in_order.where(col("raised").isNotNull())
    state = struct("at", "raised")
    with_previous = with_running_max(
        triggers, "before", state, ["sensor_id"], "at", HOUR
    )
    state_changed = col("raised") != null_as_false(col("before.raised"))
    return with_previous.where(state_changed & col("temperature").isNotNull()).select(
        "sensor_id",
        "event_time",
        when(col("raised"), "raise").otherwise("clear").alias("transition"),
        "temperature",
    )


def get_latest_states(in_order: DataFrame) -> DataFrame:
    """Return each sensor's state after applying the in-order readings."""
    state_set_at = when(col("raised").isNotNull(), col("at"))
    return in_order.groupBy("sensor_id").agg(
        F.max("event_time").alias("event_time"),
        null_as_false(max_by("raised", state_set_at)).alias("raised"),
    )

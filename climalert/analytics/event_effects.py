"""Temperature and humidity before and after device events.

Interval sums are computed as the difference of the running totals at the two boundaries. This
avoids joining events to readings and keeps the cost linear however many intervals overlap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode_outer,
    floor,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from climalert.analytics.logs import filter_with_sensor_and_time, filter_not_null
from climalert.functions.numbers import floor_to
from climalert.functions.times import SECOND, micros
from climalert.operators.windows import measure_sums
from climalert.scaling.sequences import (
    detect_key_skew,
    assign_overlapping_blocks,
    partial_aggregate,
    estimate_task_count,
)
from climalert.sources.files import materialize

SPAN_SECONDS = 300

# Readings within one span of a block boundary are replicated, so larger blocks mean fewer copies.
_SPANS_PER_BLOCK = 48

# Start and end of each interval, as offsets in spans from the event time.
_SIDES = {"before": (-1, 0), "after": (0, 1)}


def summarize_climate_around_events(
    events: DataFrame, log: DataFrame, span_seconds: int = SPAN_SECONDS
) -> DataFrame:
    """Return the sensor's reading counts and averages before and after each distinct event.

    ``events`` has ``sensor_id``, ``event_time`` in whole seconds, and ``event_value``; rows with a
    null in any of them are dropped. Intervals are half-open, so a reading at the event time counts
    as after. Events without readings are kept, with counts of 0 and null averages.
    """
    event_keys = ("sensor_id", "event_time", "event_value")
    events = materialize(
        filter_not_null(events, *event_keys).select(*event_keys).distinct()
    )
    sums = _sum_around_events(
        events.select("sensor_id", "event_time").distinct(), log, span_seconds
    )
    averages = [
        try_divide(f"{measure}_sum_{side}", f"{measure}_count_{side}").alias(
            f"{measure}_{side}"
        )
        for measure in ("t", "h")
        for side in _SIDES
    ]
    joined = events.join(sums, ["sensor_id", "event_time"])
    return joined.select(*event_keys, "readings_before", "readings_after", *averages)


def _sum_around_events(
    event_times: DataFrame, log: DataFrame, span_seconds: int
) -> DataFrame:
    """Sum readings before and after each event, pre-aggregating only skewed blocks by second."""
    block_seconds = _SPANS_PER_BLOCK * span_seconds
    aggregations = {"readings": count("*"), **measure_sums()}
    readings = filter_with_sensor_and_time(log).withColumn(
        "at", _epoch_second("reading_time")
    )
    epoch_second = col("at")
    block_number = floor(micros(col("reading_time")) / (block_seconds * SECOND))
    row_count, is_skewed = detect_key_skew(readings, "sensor_id", block_number)
    num_partitions = estimate_task_count(readings, row_count)
    per_second_sums = partial_aggregate(
        readings.where(is_skewed), ["sensor_id", "at"], aggregations, num_partitions
    )
    partial_sums = _to_partial_sums(readings.where(~is_skewed)).unionByName(
        per_second_sums
    )
    event_times = event_times.withColumn("at", _epoch_second("event_time"))
    boundary_offsets = when(col("event_time").isNotNull(), lit([-1, 0, 1]))
    preceding_window = Window.partitionBy("sensor_id", "block").orderBy("at")
    preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        assign_overlapping_blocks(
            partial_sums, "at", block_seconds, span_seconds, span_seconds
        )
        .unionByName(
            event_times.withColumn("block", floor_to(epoch_second, block_seconds)),
            allowMissingColumns=True,
        )
        .repartition(num_partitions, "sensor_id", "block")
        .withColumn("edge", explode_outer(boundary_offsets))
        .withColumn("at", epoch_second + zeroifnull("edge") * span_seconds)
        .withColumns(
            {name: F.sum(name).over(preceding_window) for name in aggregations}
        )
        .where(col("edge").isNotNull())
        .groupBy("sensor_id", "block", "event_time")
        .agg(
            *[
                _running_total_delta(name, side)
                for name in aggregations
                for side in _SIDES
            ]
        )
    )


def _epoch_second(time_col: str) -> Column:
    """Floor a timestamp to epoch seconds, which compress better than microseconds."""
    return call_function("div", floor_to(micros(col(time_col)), SECOND), lit(SECOND))


def _to_partial_sums(readings: DataFrame) -> DataFrame:
    """Convert each reading to a single-row partial aggregate."""
    return readings.select(
        "sensor_id",
        "at",
        lit(1).alias("readings"),
        col("temperature").alias("t_sum"),
        col("humidity").alias("h_sum"),
        col("temperature").isNotNull().cast("int").alias("t_count"),
        col("humidity").isNotNull().cast("int").alias("h_count"),
    )


def _running_total_delta(total_col: str, side: str) -> Column:
    start_total, end_total = (
        F.max(when(col("edge") == offset, col(total_col))) for offset in _SIDES[side]
    )
    return (zeroifnull(end_total) - zeroifnull(start_total)).alias(
        f"{total_col}_{side}"
    )

"""Find temperature alerts that coincide with humidity alerts in the same building.

A range join would produce every pair, which is quadratic in a busy building's alert rate. Running
counts over each building's timeline give the same result in one pass. The functions work on batch
DataFrames or single micro-batches. Their input holds both alert types, distinguished by the
``humid`` flag.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, when, zeroifnull

from climalert.functions.times import SECOND, micros
from climalert.scaling.sequences import TIME_BLOCK_SIZE, assign_overlapping_blocks

_BUILDING_TIME_KEYS = ["building_id", "msg_time"]


def build_alert_timeline(alerts: DataFrame, within_seconds: int) -> DataFrame:
    """Assign each building's alert timestamps to every time ``block`` whose results they affect.

    Alerts are pre-aggregated by building and timestamp so that duplicates cannot cause skew.
    """
    tolerance = within_seconds * SECOND
    counts = alerts.groupBy(*_BUILDING_TIME_KEYS).agg(
        count_if("humid").alias("humid_alerts")
    )
    timeline = counts.withColumn("at", micros(col("msg_time")))
    return assign_overlapping_blocks(
        timeline, "at", TIME_BLOCK_SIZE, look_back=tolerance, look_ahead=tolerance
    )


def find_coinciding_alerts(
    alerts: DataFrame, blocks: DataFrame, within_seconds: int
) -> DataFrame:
    """Return temperature alerts that match humidity alerts, with the match count and earliest time.

    Only alerts in ``blocks`` are considered. These must be complete blocks from
    ``build_alert_timeline``.
    """
    tolerance = within_seconds * SECOND
    window = Window.partitionBy("building_id", "block")
    ascending = window.orderBy("at")
    descending = window.orderBy(desc("at"))
    up_to_end = ascending.rangeBetween(Window.unboundedPreceding, tolerance)
    before_start = ascending.rangeBetween(Window.unboundedPreceding, -tolerance - 1)
    from_start = descending.rangeBetween(Window.unboundedPreceding, tolerance)
    total = F.sum("humid_alerts")
    humidity_time = when(col("humid_alerts") > 0, col("msg_time"))
    match_stats = blocks.select(
        *_BUILDING_TIME_KEYS,
        "own",
        (total.over(up_to_end) - zeroifnull(total.over(before_start))).alias(
            "humidity_alerts"
        ),
        F.min(humidity_time).over(from_start).alias("first_humidity_time"),
    )
    matched = match_stats.where(col("own") & (col("humidity_alerts") > 0)).drop("own")
    return alerts.where(~col("humid")).drop("humid").join(matched, _BUILDING_TIME_KEYS)

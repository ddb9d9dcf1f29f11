"""Averages and other aggregations over sliding windows.

Each task partially aggregates its own readings first, so the shuffle carries one row per task and
window, regardless of how many readings the window contains.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, window

from climalert.functions.times import (
    WATERMARK_SHIFT_SECONDS,
    from_watermark_time,
    period_start,
    seconds_interval,
    to_watermark_time,
)
from climalert.settings import Windows

Aggregations = Mapping[str, Column]


def sliding_window(time: str, windows: Windows, shift_seconds: int = 0) -> Column:
    """Assign each timestamp to its half-open windows, as ``window``. Null timestamps get none."""
    durations = (
        windows.length_seconds,
        windows.slide_seconds,
        shift_seconds % windows.slide_seconds,
    )
    return window(time, *[f"{duration} seconds" for duration in durations])


def window_start(time: str, windows: Windows) -> Column:
    """Return the start of each ``sliding_window``, which is cheaper to group by than the struct."""
    return sliding_window(time, windows)["start"].alias("window_start")


def window_end(windows: Windows) -> Column:
    """Compute the window end from a row's ``window_start``."""
    return (col("window_start") + seconds_interval(windows.length_seconds)).alias(
        "window_end"
    )


def pane_start(time: str, windows: Windows) -> Column:
    """Return the start of a timestamp's ``pane``. Timestamps in a pane share the same windows."""
    return period_start(time, f"{windows.pane_seconds} seconds").alias("pane")


def average_aggregations() -> dict[str, Column]:
    """Return aggregate expressions for ``t_avg``, ``h_avg`` and the ``readings`` count."""
    return {
        "t_avg": avg("temperature"),
        "h_avg": avg("humidity"),
        "readings": count("*"),
    }


def window_averages(
    readings: DataFrame, time: str, windows: Windows = Windows()
) -> DataFrame:
    """Average across all sensors per window. There is no watermark, so late readings are kept."""
    return aggregate_by_window(readings, time, windows, average_aggregations())


def closing_window_averages(
    readings: DataFrame, time: str, windows: Windows
) -> DataFrame:
    """Average a stream across all sensors per window, using a watermark to close windows."""
    return aggregate_by_watermarked_window(
        readings, time, windows, average_aggregations()
    )


def measure_sums() -> dict[str, Column]:
    """Return each metric's sum and count, partial aggregates that can be merged into averages."""
    return {
        "t_sum": F.sum("temperature"),
        "h_sum": F.sum("humidity"),
        "t_count": count("temperature"),
        "h_count": count("humidity"),
    }


def with_averages(sums: DataFrame) -> DataFrame:
    """Add ``t_avg`` and ``h_avg``, computed from the ``measure_sums`` columns."""
    return sums.withColumns(
        {
            "t_avg": try_divide("t_sum", "t_count"),
            "h_avg": try_divide("h_sum", "h_count"),
        }
    )


def sensor_window_sums(reading_log: DataFrame, windows: Windows) -> DataFrame:
    """Compute the ``measure_sums`` per window and sensor."""
    sums = aggregate_by_window(
        reading_log, "reading_time", windows, measure_sums(), ["sensor_id"]
    )
    return sums.drop("window_end")


def aggregate_by_window(
    df: DataFrame,
    time: str,
    windows: Windows,
    aggregations: Aggregations,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``window_start``, ``window_end`` and the ``group_keys`` columns."""
    grouped = df.groupBy(window_start(time, windows), *group_keys)
    aggregated = grouped.agg(*[expr.alias(name) for name, expr in aggregations.items()])
    return aggregated.select(
        "window_start", window_end(windows), *group_keys, *aggregations
    )


def aggregate_by_watermarked_window(
    df: DataFrame,
    time: str,
    windows: Windows,
    aggregations: Aggregations,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Like ``aggregate_by_window``, for a stream whose windows close after the allowed lateness.

    A closed window ignores late rows and its state is evicted. The ``window`` column is kept
    because it propagates the watermark to any downstream aggregation.
    """
    return (
        with_watermark(df, time, windows)
        .groupBy(
            sliding_window("instant", windows, WATERMARK_SHIFT_SECONDS), *group_keys
        )
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .withColumn("window_start", from_watermark_time(col("window.start")))
        .withColumn("window_end", from_watermark_time(col("window.end")))
    )


def with_watermark(df: DataFrame, time: str, windows: Windows) -> DataFrame:
    """Add the shifted event time as ``instant`` and define the stream's watermark on it."""
    if windows.max_lead_seconds is not None:
        exceeds_max_lead = col(time) > col("msg_time") + seconds_interval(
            windows.max_lead_seconds
        )
        df = df.observe(
            "clocks", count_if(exceeds_max_lead).alias("fast_clock_readings")
        ).where(~exceeds_max_lead)
    shifted = df.withColumn("instant", to_watermark_time(col(time)))
    return shifted.withWatermark("instant", f"{windows.lateness_seconds} seconds")

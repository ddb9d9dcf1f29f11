"""Stateful operators whose state is unbounded unless a horizon (watermark delay) is configured."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from climalert.operators.windows import (
    Aggregations,
    aggregate_by_watermarked_window,
    aggregate_by_window,
    with_watermark,
)
from climalert.settings import Stream, Windows


def window_summaries(
    df: DataFrame,
    windows: Windows,
    stream: Stream,
    aggregations: Aggregations,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``event_time`` window, using the horizon, if set, as the watermark delay."""
    if stream.horizon_seconds is None:
        return aggregate_by_window(df, "event_time", windows, aggregations, by)
    watermark_settings = replace(windows, lateness_seconds=stream.horizon_seconds)
    return aggregate_by_watermarked_window(
        df, "event_time", watermark_settings, aggregations, by
    ).drop("window")


def deduplicate_stream(
    df: DataFrame, columns: Sequence[str], stream: Stream
) -> DataFrame:
    """Deduplicate an update-mode stream on ``columns``, emitting only the first occurrence.

    Without a horizon this aggregates instead of calling ``dropDuplicates``, because partial
    aggregation combines duplicates before the shuffle. A producer stuck in a retry loop therefore
    cannot overload a single task.
    """
    if stream.horizon_seconds is not None:
        watermarked_df = with_watermark(
            df, "msg_time", Windows(lateness_seconds=stream.horizon_seconds)
        )
        return watermarked_df.select(*columns, "instant").dropDuplicatesWithinWatermark(
            list(columns)
        )
    # In a stream, current_timestamp() is the batch timestamp, which is checkpointed for replays.
    return (
        df.withColumn("seen", current_timestamp())
        .groupBy(*columns)
        .agg((F.min("seen") == F.max("seen")).alias("only_in_this_batch"))
        .where("only_in_this_batch")
    )

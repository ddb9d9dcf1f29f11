"""Batch simulation of the window alert job's per-trigger output under a rate limit.

The result has the same columns as ``streaming.publication_log``, which records a live job's output.
Here it is derived from a stored topic in a single query plan, regardless of the number of triggers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from climalert.functions.measures import null_as_false
from climalert.functions.numbers import integer_divide
from climalert.functions.times import seconds_interval
from climalert.operators import readings
from climalert.operators.rules import RuleSet
from climalert.operators.window_alerts import ALERT_COLUMNS, encode
from climalert.operators.windows import measure_sums, aggregate_by_window, with_averages
from climalert.scaling.lookups import Lookup
from climalert.scaling.sequences import (
    OFFSET_BLOCK_SIZE,
    with_running_max,
    with_preceding_sum,
)
from climalert.settings import Topics, Windows
from climalert.sources.files import materialize

_TRIGGERS_PER_BLOCK = 4096

# A trigger's max event time advances the watermark only when the trigger ends, and Spark filters
# late rows using the watermark from the start of the previous trigger.
_WATERMARK_LAG = 2


def simulate_publication_log(
    records: DataFrame,
    rules: RuleSet,
    records_per_trigger: int,
    windows: Windows = Windows(),
) -> DataFrame:
    """Simulate all messages in ``complete`` and ``update`` mode; a limit of 0 means unlimited.

    ``send_no`` counts the triggers that have emitted the window's code so far. ``interim`` is true
    if the window accepted more readings later. ``dropped_readings`` counts readings that arrived
    after the window closed and are not reflected in any message of that output mode.
    """
    batched_readings = materialize(
        with_trigger_numbers(readings.decode(records), records_per_trigger)
    )
    alerts = rules.alerts(_compute_window_states(batched_readings, windows))
    code_window = Window.partitionBy("window_start", "output_mode", "code").orderBy(
        "trigger_no"
    )
    is_first_in_state = ~col("trigger_no").eqNullSafe(
        lag("trigger_no").over(code_window)
    )
    send_count = when(is_first_in_state, col("until") - col("trigger_no") + 1)
    previous_sends = F.sum("sends").over(
        code_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    block_starts = sequence("trigger_no", "until", lit(_TRIGGERS_PER_BLOCK))
    block_triggers = sequence(
        "block", least(col("block") + _TRIGGERS_PER_BLOCK - 1, "until")
    )
    messages = (
        alerts.withColumn("sends", send_count)
        .withColumn("unsent", col("trigger_no") - 1 - zeroifnull(previous_sends))
        .withColumn("block", explode(block_starts))
        .repartition("window_start", "block")
        .withColumn("trigger_no", explode(block_triggers))
    )
    return encode(messages, Topics().window_alerts).select(
        "output_mode",
        "trigger_no",
        "msg_key",
        "msg_value",
        *ALERT_COLUMNS,
        "readings",
        (col("trigger_no") - col("unsent")).cast("int").alias("send_no"),
        "interim",
        "dropped_readings",
    )


def with_trigger_numbers(decoded: DataFrame, records_per_trigger: int) -> DataFrame:
    """Assign a 1-based ``trigger_no`` to each decoded reading.

    Every trigger but the last consumes exactly the limit, in offset order and in proportion to each
    partition's record count. Records are counted by rank, so offset gaps have no effect.
    """
    topic_partition = concat_ws("/", "topic", "msg_partition").alias("lane")
    df = decoded.select(
        topic_partition, "msg_offset", "event_time", "temperature", "humidity"
    )
    df, row_weight = materialize(df), lit(1)
    row_count = df.count()
    strides = Lookup.measured(
        df.groupBy("lane").agg((row_count / count("*")).alias("pace"))
    )
    ranked = with_preceding_sum(
        df, "rank", row_weight, ["lane"], "msg_offset", OFFSET_BLOCK_SIZE
    )
    scaled_rank = floor((col("rank") + 1) * col("pace"))
    scheduled = materialize(
        strides.join_to(ranked, ["lane"]).withColumn("due", scaled_rank)
    )
    tiebreaker = row_number().over(Window.partitionBy("due").orderBy("lane")) - 1
    global_position = col("ahead") + tiebreaker
    trigger_number = (
        integer_divide(global_position, records_per_trigger or max(row_count, 1)) + 1
    )
    scheduled = with_preceding_sum(
        scheduled, "ahead", row_weight, [], "due", OFFSET_BLOCK_SIZE
    )
    return scheduled.select(*df.columns, trigger_number.alias("trigger_no"))


def _compute_window_states(batched_readings: DataFrame, windows: Windows) -> DataFrame:
    """Compute window averages per mode after each update; ``until`` is the last emitting trigger."""
    max_event_times = batched_readings.groupBy("trigger_no").agg(
        F.max("event_time").alias("newest")
    )
    watermarks = with_running_max(
        max_event_times,
        "seen",
        col("newest"),
        [],
        "trigger_no",
        _TRIGGERS_PER_BLOCK,
        inclusive=True,
    ).select(
        (col("trigger_no") + _WATERMARK_LAG).alias("trigger_no"),
        (col("seen") - seconds_interval(windows.lateness_seconds)).alias("watermark"),
    )
    aggregations = {**measure_sums(), "readings": count("*")}
    is_update_mode = col("output_mode") == "update"
    is_late = is_update_mode & null_as_false(col("window_end") <= col("watermark"))
    state_window = Window.partitionBy("window_start", "output_mode")
    ordered_window = state_window.orderBy("trigger_no")
    next_trigger = lead("trigger_no").over(ordered_window)
    last_trigger = lit(batched_readings.agg(F.max("trigger_no")).first()[0])
    repeated_until = coalesce(next_trigger - 1, last_trigger)
    return with_averages(
        aggregate_by_window(
            batched_readings, "event_time", windows, aggregations, ["trigger_no"]
        )
        .join(watermarks, "trigger_no", "left")
        .withColumn("output_mode", explode(lit(["complete", "update"])))
        .withColumn(
            "dropped_readings",
            F.sum(col("readings") * is_late.cast("int")).over(state_window),
        )
        .where(~is_late)
        .withColumns({name: F.sum(name).over(ordered_window) for name in aggregations})
        .withColumn("interim", next_trigger.isNotNull())
        .withColumn(
            "until", when(is_update_mode, col("trigger_no")).otherwise(repeated_until)
        )
    )

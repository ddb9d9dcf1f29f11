"""Reports for tuning a stream's allowed lateness and per-trigger rate limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
)

from climalert.functions.times import SECOND, micros, period_start, seconds_between
from climalert.operators.readings import good_readings
from climalert.scaling.sequences import (
    OFFSET_BLOCK_SIZE,
    with_running_max,
    with_preceding_sum,
)
from climalert.settings import Windows
from climalert.sources.files import materialize

LATENESS_ALLOWANCES_SECONDS = (0, 10, 30, 60, 300, 3600)
INTAKE_LIMITS = (6, 60, 600, 6000, 60_000, 600_000)

_TRIGGERS_PER_BLOCK = 4096


def compute_lateness_tradeoff(
    records: DataFrame, allowances: Sequence[int] = LATENESS_ALLOWANCES_SECONDS
) -> DataFrame:
    """Count late readings per date and allowance, relative to their partition's max event time."""
    msg_date = col("msg_time").cast("date").alias("msg_date")
    late_counts = [
        struct(
            lit(allowance).alias("allowance_seconds"),
            count_if(col("lag") > allowance).alias("late_readings"),
        )
        for allowance in allowances
    ]
    return (
        _with_preceding_max(records, [msg_date], newest=col("event_time"))
        .withColumn("lag", seconds_between(col("event_time"), col("newest")))
        .groupBy("msg_date")
        .agg(count("*").alias("readings"), array(*late_counts).alias("late"))
        .select("msg_date", "readings", inline("late"))
        .withColumn("late_share", col("late_readings") / col("readings"))
        .select(
            "msg_date", "allowance_seconds", "readings", "late_readings", "late_share"
        )
    )


def find_lateness_causes(records: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Find sensors whose clock skew makes on-time readings late, and count those readings.

    A reading is on time if it was sent within the allowed lateness of its event time. If it still
    lags its partition's max event time by more than that, it is attributed to the sensor that
    reported the max, provided the max was ahead of its send time. Ties go to the highest id.
    """
    allowed_lateness = windows.lateness_seconds
    is_on_time = seconds_between(col("event_time"), col("msg_time")) <= allowed_lateness
    is_clock_ahead = col("event_time") > col("msg_time")
    extra_columns = [
        col("sensor_id"),
        is_on_time.alias("punctual"),
        is_clock_ahead.alias("fast"),
    ]
    return (
        _with_preceding_max(
            records, extra_columns, newest=struct("event_time", "fast", "sensor_id")
        )
        .withColumn("lag", seconds_between(col("event_time"), col("newest.event_time")))
        .where(col("punctual") & col("newest.fast") & (col("lag") > allowed_lateness))
        .groupBy("newest.sensor_id")
        .agg(
            count("*").alias("readings_made_late"),
            F.max("lag").alias("max_lag_seconds"),
            F.min("event_time").alias("first_late_time"),
            F.max("event_time").alias("last_late_time"),
        )
    )


def simulate_intake_backlog(
    records: DataFrame,
    rate_limits: Sequence[int] = INTAKE_LIMITS,
    trigger_seconds: int = 30,
) -> DataFrame:
    """Simulate a job's peak backlog for each date and records-per-trigger limit.

    The backlog after a trigger is the maximum excess of arrivals over capacity across all trigger
    ranges ending with it (Lindley, 1952). This needs only a running total and a running maximum
    rather than iterating over triggers. Peaks consider only triggers with new records.
    """
    rate_limit = col("records_per_trigger")
    trigger_number = col("number")
    arrivals = col("arrivals")
    trigger_start = period_start("msg_time", f"{trigger_seconds} seconds").alias(
        "start"
    )
    triggers = materialize(
        records.groupBy(trigger_start).agg(count("*").alias("arrivals"))
    ).select(
        col("start").cast("date").alias("msg_date"),
        (micros(col("start")) / (trigger_seconds * SECOND))
        .cast("bigint")
        .alias("number"),
        "arrivals",
        explode(lit(list(rate_limits))).alias("records_per_trigger"),
    )
    window_args = (["records_per_trigger"], "number", _TRIGGERS_PER_BLOCK)
    triggers = with_preceding_sum(triggers, "arrived", arrivals, *window_args)
    spare_capacity = rate_limit * trigger_number - col("arrived")
    triggers = with_running_max(
        triggers, "most_spare", spare_capacity, *window_args, inclusive=True
    )
    backlog = greatest(
        col("most_spare") - spare_capacity + arrivals - rate_limit, lit(0)
    )
    return (
        triggers.groupBy("msg_date", "records_per_trigger")
        .agg(
            F.sum(arrivals).alias("records"),
            F.max(arrivals).alias("peak_arrivals"),
            F.max(backlog).alias("peak_backlog"),
        )
        .withColumn(
            "peak_wait_seconds",
            ceil(col("peak_backlog") / rate_limit) * trigger_seconds,
        )
    )


def _with_preceding_max(
    records: DataFrame, extra_columns: Sequence[Column], newest: Column
) -> DataFrame:
    """Return valid readings with the max of ``newest`` over earlier offsets in their partition."""
    valid_readings = good_readings(records).select(
        "msg_partition", "msg_offset", "event_time", *extra_columns
    )
    return with_running_max(
        materialize(valid_readings),
        "newest",
        newest,
        ["msg_partition"],
        "msg_offset",
        OFFSET_BLOCK_SIZE,
    )

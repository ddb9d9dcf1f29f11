"""Per-sensor time series reports.

To limit skew, each report first aggregates rows by sensor and timestamp, so duplicates do not
accumulate in one task. It then partitions by time block, so a high-volume sensor is spread over as
many tasks as it has blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from climalert.analytics.logs import filter_with_sensor_and_time, filter_not_null
from climalert.functions.measures import METRICS, breaches_any_limit, explode_metrics
from climalert.functions.numbers import floor_to
from climalert.functions.times import SECOND, from_micros, micros
from climalert.operators.reading_alerts import extract_building_alerts
from climalert.scaling.lookups import Lookup
from climalert.scaling.sequences import (
    TIME_BLOCK_SIZE,
    aggregate_into_blocks,
    collapse_consecutive_runs,
    partial_aggregate,
    estimate_task_count,
    with_running_max,
)
from climalert.settings import Limits
from climalert.sources.files import materialize

_GRID_STEPS_PER_BLOCK = 1000


def find_stuck_periods(
    log: DataFrame, min_readings: int = 10, max_gap_seconds: int = 60
) -> DataFrame:
    """Find periods in which a sensor repeatedly reports the same temperature and humidity."""
    readings = _with_epoch_micros(
        filter_not_null(filter_with_sensor_and_time(log), *METRICS).select(
            "sensor_id", "reading_time", *METRICS
        )
    )
    num_tasks = estimate_task_count(readings)
    block = floor_to(col("at"), TIME_BLOCK_SIZE)
    pre_aggregated = partial_aggregate(
        readings, readings.columns, {"block": block}, num_tasks
    )
    runs = collapse_consecutive_runs(
        pre_aggregated.repartition(num_tasks, "sensor_id", "block").distinct(),
        ["sensor_id"],
        "at",
        TIME_BLOCK_SIZE,
        max_gap=max_gap_seconds * SECOND,
        same=METRICS,
        min_length=min_readings,
        block="block",
    )
    return runs.select(
        "sensor_id",
        from_micros(col("run_first")).alias("stuck_from"),
        from_micros(col("run_last")).alias("stuck_until"),
        col("run_length").alias("readings"),
        *METRICS,
    )


def jumps(
    log: DataFrame,
    temperature_step: int = 5,
    humidity_step: int = 15,
    within_seconds: int = 60,
) -> DataFrame:
    """Find values that differ from the sensor's previous value by more than the given step.

    The previous value must be at most ``within_seconds`` older.
    """
    max_gap = within_seconds * SECOND
    readings = _with_epoch_micros(filter_with_sensor_and_time(log))
    max_aggs = {metric: F.max(metric) for metric in METRICS}
    preceding_frame = _block_window_spec().rowsBetween(Window.unboundedPreceding, -1)
    lag_columns = {}
    for metric in METRICS:
        measured_at = when(col(metric).isNotNull(), col("at"))
        lag_columns[f"{metric}_before"] = last(metric, ignorenulls=True).over(
            preceding_frame
        )
        lag_columns[f"{metric}_at"] = F.max(measured_at).over(preceding_frame)
    value_pairs = explode_metrics(
        measured=METRICS,
        previous_measured=("temperature_before", "humidity_before"),
        previous_at=("temperature_at", "humidity_at"),
        step=(lit(temperature_step), lit(humidity_step)),
    )
    abs_change = F.abs(col("measured").cast("bigint") - col("previous_measured"))
    return (
        aggregate_into_blocks(
            readings,
            ["sensor_id"],
            "at",
            TIME_BLOCK_SIZE,
            max_aggs,
            F.max,
            look_back=max_gap,
        )
        .withColumns(lag_columns)
        .where("own")
        .select("sensor_id", "at", value_pairs)
        .where((col("at") - col("previous_at") <= max_gap) & (abs_change > col("step")))
        .select(
            "sensor_id",
            "metric",
            from_micros(col("at")).alias("reading_time"),
            "measured",
            from_micros(col("previous_at")).alias("previous_time"),
            "previous_measured",
        )
    )


def trailing_averages(
    log: DataFrame, limits: Limits = Limits(), span_seconds: int = 60
) -> DataFrame:
    """Compute each sensor's trailing averages over ``span_seconds`` at every reading timestamp.

    Each trailing sum is the difference of two cumulative sums, so its cost is independent of the
    number of rows in the span. A sliding frame would re-aggregate the whole span for every row.
    """
    span = span_seconds * SECOND
    partial_aggs = {
        "readings": count("*"),
        "t_sum": F.sum("temperature"),
        "t_count": count("temperature"),
        "h_sum": F.sum("humidity"),
        "h_count": count("humidity"),
    }
    readings = _with_epoch_micros(filter_with_sensor_and_time(log))
    cumulative_frame = _block_window_spec().rangeBetween(Window.unboundedPreceding, 0)
    before_span_frame = _block_window_spec().rangeBetween(
        Window.unboundedPreceding, -span
    )

    def sum_over_span(name: str) -> Column:
        return F.sum(name).over(cumulative_frame) - coalesce(
            F.sum(name).over(before_span_frame), lit(0)
        )

    return (
        aggregate_into_blocks(
            readings,
            ["sensor_id"],
            "at",
            TIME_BLOCK_SIZE,
            partial_aggs,
            F.sum,
            look_back=span,
        )
        .withColumns({name: sum_over_span(name) for name in partial_aggs})
        .where("own")
        .select(
            "sensor_id",
            from_micros(col("at")).alias("reading_time"),
            "readings",
            try_divide("t_sum", "t_count").alias("t_avg"),
            try_divide("h_sum", "h_count").alias("h_avg"),
        )
        .withColumn("alerting", breaches_any_limit(limits, "t_avg", "h_avg"))
    )


def resample(
    log: DataFrame, step_seconds: int = 30, carry_seconds: int = 300
) -> DataFrame:
    """Resample each sensor to a regular time grid, forward-filling for up to ``carry_seconds``.

    Timestamps are rounded up to the grid and readings are aggregated to one row per grid time.
    Each row is then forward-filled until the next row or until its values expire.
    """
    step = step_seconds * SECOND
    max_age = carry_seconds * SECOND
    block_size = step * _GRID_STEPS_PER_BLOCK
    timestamp = col("at")
    grid_time = col("grid")
    block = col("block")

    def get_latest_non_null(metric: str) -> Column:
        timestamped_value = struct(col("taken").alias("at"), col(metric).alias("value"))
        return F.max(when(col(metric).isNotNull(), timestamped_value))

    readings = (
        filter_with_sensor_and_time(log)
        .withColumn("taken", micros(col("reading_time")))
        .withColumn("at", floor_to(col("taken") + step - 1, step))
    )
    latest_aggs = {
        "last_taken": F.max("taken"),
        **{metric: get_latest_non_null(metric) for metric in METRICS},
    }
    cumulative_frame = _block_window_spec().rowsBetween(Window.unboundedPreceding, 0)
    next_timestamp = lead("at").over(_block_window_spec())
    fill_columns = {
        "first": greatest(timestamp, block),
        "last": least(
            next_timestamp - 1, col("last_taken") + max_age, block + block_size - 1
        ),
        **{metric: F.max(metric).over(cumulative_frame) for metric in METRICS},
    }
    return (
        aggregate_into_blocks(
            readings,
            ["sensor_id"],
            "at",
            block_size,
            latest_aggs,
            F.max,
            look_back=max_age,
        )
        .withColumns(fill_columns)
        .where(col("first") <= col("last"))
        .withColumn(
            "grid", explode(sequence("first", "last", lit(step).cast("bigint")))
        )
        .select(
            "sensor_id",
            from_micros(grid_time).alias("grid_time"),
            *[
                when(
                    col(metric)["at"] >= grid_time - max_age, col(metric)["value"]
                ).alias(metric)
                for metric in METRICS
            ],
            from_micros(col("last_taken")).alias("last_reading_time"),
        )
    )


def join_alert_context(records: DataFrame, log: DataFrame) -> DataFrame:
    """Join each single-reading alert to its building's latest logged reading at or before it.

    This as-of join unions alert and reading timestamps into one timeline and takes a running max.
    """
    alerts = materialize(extract_building_alerts(records))
    join_keys = ["building_id", "msg_time"]
    alert_times = alerts.select(*join_keys).withColumn("at", micros(col("msg_time")))
    readings = _select_asof_candidates(log, alert_times)
    timeline = alert_times.distinct().unionByName(readings, allowMissingColumns=True)
    timeline = with_running_max(
        timeline,
        "context",
        col("reading"),
        ["building_id"],
        "at",
        TIME_BLOCK_SIZE,
        inclusive=True,
    )
    return alerts.join(filter_not_null(timeline, "msg_time"), join_keys).select(
        *alerts.columns,
        from_micros(col("context.at")).alias("reading_time"),
        "context.temperature",
        "context.humidity",
    )


def _select_asof_candidates(log: DataFrame, alert_times: DataFrame) -> DataFrame:
    """Select as-of join candidates, keeping the maximum ``reading`` per building and timestamp.

    In a time block without alerts, only the last reading can match. If the set of blocks with
    alerts is small enough to broadcast, the other readings are dropped before the shuffle.
    """
    block = floor_to(col("at"), TIME_BLOCK_SIZE).alias("block")
    needed_flag = lit(True).alias("needed")
    alert_blocks = Lookup.measured(
        alert_times.select("building_id", block, needed_flag).distinct()
    )
    readings = _with_epoch_micros(filter_with_sensor_and_time(log)).withColumnRenamed(
        "sensor_id", "building_id"
    )
    if alert_blocks.small:
        readings = alert_blocks.join_to(
            readings.select("*", block), ["building_id", "block"], "left"
        )
    else:
        readings = readings.select("*", block, needed_flag)
    return (
        readings.groupBy("building_id", "block", when(col("needed"), col("at")))
        .agg(F.max(struct("at", *METRICS)).alias("reading"))
        .select("building_id", "reading.at", "reading")
    )


def _with_epoch_micros(df: DataFrame) -> DataFrame:
    return df.withColumn("at", micros(col("reading_time"))).drop("reading_time")


def _block_window_spec() -> WindowSpec:
    return Window.partitionBy("sensor_id", "block").orderBy("at")

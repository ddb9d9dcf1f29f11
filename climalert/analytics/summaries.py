"""Summaries of the reading log by sensor and period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
)

from climalert.analytics.logs import filter_with_sensor_and_time, filter_not_null
from climalert.functions.measures import (
    METRICS,
    breaches_any_limit,
    is_humidity_out_of_range,
    explode_metrics,
    is_too_hot,
)
from climalert.functions.numbers import QUANTILE_ACCURACY, floor_to
from climalert.functions.times import HOUR, from_micros, micros, period_start
from climalert.settings import Limits

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15


def build_rollups(log: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Build minute, hour and day rollups per sensor.

    Hours and days are aggregated from per-minute sums and counts, so the log is scanned once and
    every mean weights each reading equally.
    """
    agg_specs = {
        "readings": (count("*"), F.sum),
        "temperature_alerts": (count_if(is_too_hot(limits)), F.sum),
        "humidity_alerts": (count_if(is_humidity_out_of_range(limits)), F.sum),
    }
    for prefix, metric in zip("th", METRICS):
        agg_specs[f"{prefix}_min"] = (F.min(metric), F.min)
        agg_specs[f"{prefix}_max"] = (F.max(metric), F.max)
        agg_specs[f"{prefix}_sum"] = (F.sum(metric), F.sum)
        agg_specs[f"{prefix}_count"] = (count(metric), F.sum)

    minute = col("minute")
    minute_rollups = (
        filter_with_sensor_and_time(log)
        .groupBy("sensor_id", period_start("reading_time", "1 minute").alias("minute"))
        .agg(*[partial_agg.alias(name) for name, (partial_agg, _) in agg_specs.items()])
    )
    hour = from_micros(floor_to(micros(minute), HOUR))
    rollups = (
        minute_rollups.select(
            "*", _explode_grains(minute=minute, hour=hour, day=minute.cast("date"))
        )
        .groupBy("grain", "sensor_id", "period_start")
        .agg(*[merge_fn(name).alias(name) for name, (_, merge_fn) in agg_specs.items()])
    )
    return rollups.select(
        "grain",
        "sensor_id",
        "period_start",
        "readings",
        "t_min",
        try_divide("t_sum", "t_count").alias("t_avg"),
        "t_max",
        "h_min",
        try_divide("h_sum", "h_count").alias("h_avg"),
        "h_max",
        "temperature_alerts",
        "humidity_alerts",
    )


def estimate_active_sensors(log: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Estimate distinct counts of reporting and alerting sensors per hour, day and week.

    Hourly HyperLogLog sketches are built once and unioned into daily and weekly sketches.
    """
    hourly_activity = (
        filter_with_sensor_and_time(log)
        .groupBy(period_start("reading_time", "1 hour").alias("hour"), "sensor_id")
        .agg(
            count("*").alias("readings"),
            bool_or(breaches_any_limit(limits)).alias("alerted"),
        )
    )
    alerting_sensor_id = when(col("alerted"), col("sensor_id"))
    hourly_sketches = hourly_activity.groupBy("hour").agg(
        F.sum("readings").alias("readings"),
        hll_sketch_agg("sensor_id", _SKETCH_BITS).alias("sensors"),
        hll_sketch_agg(alerting_sensor_id, _SKETCH_BITS).alias("alerting_sensors"),
    )
    day = col("hour").cast("date")
    grains = _explode_grains(hour=col("hour"), day=day, week=trunc(day, "week"))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("sensors", "alerting_sensors")
    ]
    return (
        hourly_sketches.select("*", grains)
        .groupBy("grain", "period_start")
        .agg(F.sum("readings").alias("readings"), *estimates)
    )


def estimate_measure_quantiles(log: DataFrame) -> DataFrame:
    """Estimate quantiles per sensor and metric by merging sketches built in each task."""
    probabilities = list(QUANTILES.values())
    quantile_aggs = [
        percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
        for name in METRICS
    ]
    count_aggs = [count(name).alias(f"{name}_count") for name in METRICS]
    quantile_columns = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    metric_stats = explode_metrics(
        readings=("temperature_count", "humidity_count"), quantiles=METRICS
    )
    return (
        filter_not_null(log, "sensor_id")
        .groupBy("sensor_id")
        .agg(*quantile_aggs, *count_aggs)
        .select("sensor_id", metric_stats)
        .where(col("readings") > 0)
        .select("sensor_id", "metric", "readings", *quantile_columns)
    )


def _explode_grains(**period_starts: Column) -> Column:
    """Return a generator expression that emits one row per ``grain`` with its ``period_start``."""
    periods = [
        struct(
            lit(grain).alias("grain"), start.cast("timestamp_ntz").alias("period_start")
        )
        for grain, start in period_starts.items()
    ]
    return inline(array(*periods))

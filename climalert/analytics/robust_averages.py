"""Window averages that are robust to high-frequency sensors and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    try_multiply,
    when,
)

from climalert.analytics.logs import filter_with_sensor_and_time
from climalert.functions.measures import METRICS, explode_metrics
from climalert.operators.windows import pane_start, sensor_window_sums, window_start
from climalert.settings import Windows

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def compute_balanced_averages(
    log: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Compute each window's plain averages and averages that weight every sensor equally."""
    sensor_sums = sensor_window_sums(filter_with_sensor_and_time(log), windows)
    return sensor_sums.groupBy("window_start").agg(
        count("*").alias("sensors"),
        try_divide(F.sum("t_sum"), F.sum("t_count")).alias("t_avg"),
        try_divide(F.sum("h_sum"), F.sum("h_count")).alias("h_avg"),
        avg(try_divide("t_sum", "t_count")).alias("t_balanced"),
        avg(try_divide("h_sum", "h_count")).alias("h_balanced"),
    )


def compute_sigma_clipped_averages(
    log: DataFrame, windows: Windows = Windows(), sigmas: int = 3, iterations: int = 5
) -> DataFrame:
    """Compute the average per window and metric after iterative sigma clipping.

    Each iteration drops values more than ``sigmas`` population standard deviations from the mean
    of the remaining values. Panes are pre-aggregated into compact value histograms, which are
    merged into per-window histograms. All iterations then run without a further shuffle.
    """
    frequency = col("copies")
    value = col("value")
    dropped_in = col("dropped_in")
    histogram = (
        log.select("reading_time", explode_metrics(value=METRICS))
        .where(value.isNotNull())
        .groupBy(pane_start("reading_time", windows), "metric", "value")
        .count()
        .select(window_start("pane", windows), "metric", "value", "count")
        .repartition("window_start", "metric")
        .groupBy("window_start", "metric", "value")
        .agg(F.sum("count").alias("copies"))
        .withColumn("total", frequency * value)
        .withColumn("squares", col("total").cast(_EXACT_DECIMAL_TYPE) * value)
        .withColumn("dropped_in", lit(None).cast("int"))
    )

    def sum_inliers(column: str) -> Column:
        return F.sum(when(dropped_in.isNull(), col(column)))

    window_spec = Window.partitionBy("window_start", "metric")
    sums = {
        f"kept_{name}": sum_inliers(name).over(window_spec)
        for name in ("copies", "total", "squares")
    }
    is_outlier = _is_outlier(value, *map(col, sums), sigmas)
    for iteration in range(1, iterations + 1):
        drop_iteration = coalesce(dropped_in, when(is_outlier, iteration))
        histogram = histogram.withColumns(sums).withColumn("dropped_in", drop_iteration)
    return histogram.groupBy("window_start", "metric").agg(
        F.sum("copies").alias("readings"),
        (F.sum("total") / F.sum("copies")).alias("raw_avg"),
        sum_inliers("copies").alias("kept"),
        (sum_inliers("total") / sum_inliers("copies")).alias("clipped_avg"),
        coalesce(F.max("dropped_in"), lit(0)).alias("rounds"),
    )


def _is_outlier(
    x: Column, n: Column, total: Column, sum_squares: Column, sigmas: int
) -> Column:
    """Evaluate ``(n * x - total)^2 > sigmas^2 * (n * sum_squares - total^2)`` exactly.

    Uses doubles, falling back to exact integer arithmetic for near ties. The fallback is arranged
    so that only one product can overflow, in which case its sign determines the result.
    """
    threshold = sigmas**2 * n.cast("double") * sum_squares.cast("double")
    margin = (
        F.pow(n.cast("double") * x - total, 2) + sigmas**2 * F.pow(total, 2) - threshold
    )
    x = x.cast(_EXACT_DECIMAL_TYPE)
    total = total.cast(_EXACT_DECIMAL_TYPE)
    factor = sigmas**2 * sum_squares + x * (2 * total - x * n)
    exact_result = coalesce(
        try_multiply(factor, n) < (sigmas**2 + 1) * total * total, factor < 0
    )
    return when(F.abs(margin) > 1e-12 * threshold, margin > 0).otherwise(exact_result)

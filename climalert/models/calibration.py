"""Estimate each sensor's temperature error relative to sensors reporting at the same time.

Both models use *points*: a sensor's mean temperature in one clock minute. Each sensor has at most
one point per minute, regardless of its reporting rate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_intercept, regr_slope

from climalert.analytics.logs import aggregate_by_sensor_minute
from climalert.functions.numbers import zero_if_negligible
from climalert.functions.times import DAY
from climalert.scaling.lookups import Lookup
from climalert.scaling.ranks import percentile_rank, upper_median_rank, values_at_ranks
from climalert.session import cached
from climalert.sources.files import materialize


def estimate_sensor_offsets(log: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each sensor's constant bias by alternately fitting minute levels and sensor offsets.

    Points are partitioned by sensor once. Each iteration joins the levels to the points, computes
    the offsets within each partition, and shuffles only the partial sums per minute.
    """
    point, level = col("point"), col("level")
    by_sensor = (
        _minute_averages(log).repartition("sensor_id").sortWithinPartitions("sensor_id")
    )
    with cached(by_sensor) as points:
        minutes = points.groupBy("minute").agg(
            avg(point).alias("level"), count("*").alias("n")
        )
        levels = Lookup.measured(minutes.where(col("n") >= 2).drop("n"))
        offset = avg(point - level).over(Window.partitionBy("sensor_id"))
        for _ in range(iterations - 1):
            corrected = levels.join_to(points, ["minute"]).withColumn(
                "point", point - offset
            )
            refitted = corrected.groupBy("minute").agg(avg(point).alias("level"))
            levels = Lookup(refitted, levels.small)
        t_offset = zero_if_negligible(avg(point - level)).alias("t_offset")
        sensors = levels.join_to(points, ["minute"]).groupBy("sensor_id")
        offsets = sensors.agg(count("*").alias("minutes"), t_offset)
        return materialize(offsets)


def estimate_sensor_drift(
    log: DataFrame, min_peers: int = 3, min_minutes: int = 10
) -> DataFrame:
    """Fit a linear trend to each sensor's deviations from the per-minute median of all sensors."""
    points = materialize(_minute_averages(log))
    median_ranks = {"lower": percentile_rank(50), "upper": upper_median_rank}
    medians = values_at_ranks(
        points, ["minute"], "point", cell_width=0.25, ranks=median_ranks
    )
    medians = medians.where(col("size") >= min_peers).select(
        "minute", ((col("lower") + col("upper")) / 2).alias("median")
    )
    first_minute = F.min("minute").over(Window.partitionBy("sensor_id"))
    return (
        Lookup.measured(medians)
        .join_to(points, ["minute"])
        .withColumn("deviation", col("point") - col("median"))
        .withColumn("days", (col("minute") - first_minute) / DAY)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("minutes"),
            zero_if_negligible(regr_slope("deviation", "days")).alias("drift_per_day"),
            zero_if_negligible(regr_intercept("deviation", "days")).alias("start_bias"),
        )
        .where(col("minutes") >= min_minutes)
    )


def _minute_averages(log: DataFrame) -> DataFrame:
    return aggregate_by_sensor_minute(log, avg("temperature").alias("point"))

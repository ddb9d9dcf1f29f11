"""Short-term forecasting of the site's average temperature."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, when

from climalert.analytics.logs import filter_not_null, get_latest_date_start
from climalert.functions.times import (
    DAY,
    MINUTE,
    micros,
    period_start,
    seconds_interval,
)
from climalert.models.linear import fit_ridge
from climalert.scaling.sequences import assign_overlapping_blocks
from climalert.sources.files import materialize

# Temperatures outside this range are device faults and have no predictive value.
PLAUSIBLE_RANGE = (0, 60)

LOOKBACK_MINUTES = (3, 10, 30, 60, 180)


def forecast_temperature(
    log: DataFrame, ahead_minutes: int = 5, plausible: tuple[int, int] = PLAUSIBLE_RANGE
) -> DataFrame:
    """Return the average, forecast and actual future value for each minute of the latest date.

    A ridge regression trained on earlier dates predicts the temperature change. Its features are
    the minute's deviations from the mean of its own ``plausible`` readings and from trailing
    moving averages. With little training data, the predicted change shrinks towards zero.
    """
    minutes = materialize(_with_features(log, ahead_minutes, plausible))
    features = [name for name in minutes.columns if name.startswith("pull_")]
    start = col("minute_start")
    cutoff = get_latest_date_start(minutes, "minute_start")
    training = filter_not_null(minutes, "actual").where(
        start + seconds_interval(60 * ahead_minutes) < cutoff
    )
    predicted_change = fit_ridge(training, features, col("actual") - col("t_avg"))
    forecast = (col("t_avg") + predicted_change).alias("forecast")
    return minutes.where(start >= cutoff).select(
        "minute_start", "t_avg", forecast, "actual"
    )


def _with_features(
    log: DataFrame, ahead_minutes: int, plausible: tuple[int, int]
) -> DataFrame:
    temperature = col("temperature")
    horizon = ahead_minutes * MINUTE
    minutes = (
        filter_not_null(log, "temperature")
        .groupBy(period_start("reading_time", "1 minute").alias("minute_start"))
        .agg(
            avg(temperature).alias("t_avg"),
            avg(when(temperature.between(*plausible), temperature)).alias("plausible"),
        )
        .withColumn("at", micros(col("minute_start")))
    )
    window = Window.partitionBy("block").orderBy("at")
    moving_avgs = {
        lookback: avg("plausible").over(window.rangeBetween((1 - lookback) * MINUTE, 0))
        for lookback in LOOKBACK_MINUTES
    }
    level = coalesce("plausible", *moving_avgs.values(), "t_avg")
    return (
        assign_overlapping_blocks(
            minutes, "at", DAY, max(LOOKBACK_MINUTES) * MINUTE, look_ahead=horizon
        )
        .select(
            "own",
            "minute_start",
            "t_avg",
            F.max("t_avg").over(window.rangeBetween(horizon, horizon)).alias("actual"),
            (level - col("t_avg")).alias("pull_0"),
            *[
                (coalesce(mean, level) - level).alias(f"pull_{n}")
                for n, mean in moving_avgs.items()
            ],
        )
        .where("own")
    )

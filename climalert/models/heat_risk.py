"""Predict whether a sensor within its temperature limit will exceed it in the next minute."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log1p

from climalert.analytics.logs import (
    filter_not_null,
    get_latest_date_start,
    aggregate_by_sensor_minute,
)
from climalert.functions.measures import is_too_hot
from climalert.functions.numbers import clamp
from climalert.functions.times import DAY, MINUTE, from_micros, seconds_interval
from climalert.models.linear import fit_log_odds
from climalert.scaling.sequences import assign_overlapping_blocks
from climalert.settings import Limits
from climalert.sources.files import materialize

LOOKBACK_MINUTES = 10

# Cap on headroom, in degrees. Larger values are treated alike, which also limits outlier influence.
_FAR = 15


def predict_heat_alerts(log: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return the alert probability and outcome for the latest date's within-limit sensor-minutes.

    A logistic regression trained on earlier dates uses the sensor's headroom to the limit, its
    temperature trend and its recent history. If the training data lacks either class, no model can
    be fitted and the probability falls back to a decreasing function of headroom.
    """
    minutes = materialize(_with_history(log, limits))
    start = col("minute_start")
    cutoff = get_latest_date_start(minutes, "minute_start")
    headroom = limits.max_temperature - col("t_max").cast("double")
    mean_headroom = limits.max_temperature - col("t_mean")
    features = {
        "headroom": clamp(headroom, 0, _FAR),
        "closeness": exp(-headroom),
        "mean_closeness": exp(-mean_headroom),
        "trend": clamp(col("t_mean") - col("recent_mean"), -3, 3),
        "hot_share": col("hot_share"),
        "activity": F.log("readings"),
    }
    samples = minutes.where(~is_too_hot(limits, "t_max")).withColumns(features)
    training = filter_not_null(samples, "alerted").where(
        start + seconds_interval(60) < cutoff
    )
    log_odds = fit_log_odds(training, list(features), col("alerted"))
    if log_odds is None:
        log_odds = -1 - log1p(headroom)
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    latest_samples = samples.where(start >= cutoff)
    return latest_samples.select(
        "sensor_id", "minute_start", "t_max", probability, "alerted"
    )


def _with_history(log: DataFrame, limits: Limits) -> DataFrame:
    minutes = aggregate_by_sensor_minute(
        log,
        F.max("temperature").alias("t_max"),
        avg("temperature").alias("t_mean"),
        count("*").alias("readings"),
    )
    window = Window.partitionBy("sensor_id", "block").orderBy("minute")
    lookback_window = window.rangeBetween(-LOOKBACK_MINUTES * MINUTE, 0)
    is_hot = is_too_hot(limits, "t_max")
    history = {
        "alerted": F.max(is_hot).over(window.rangeBetween(MINUTE, MINUTE)),
        "recent_mean": avg("t_mean").over(lookback_window),
        "hot_share": avg(is_hot.cast("int")).over(lookback_window),
        "minute_start": from_micros(col("minute")),
    }
    blocks = assign_overlapping_blocks(
        minutes, "minute", DAY, LOOKBACK_MINUTES * MINUTE, look_ahead=MINUTE
    )
    return blocks.withColumns(history).where("own").drop("minute", "block", "own")

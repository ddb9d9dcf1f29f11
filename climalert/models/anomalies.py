"""Per-sensor anomaly detection on the joint distribution of temperature and humidity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, covar_pop, lit, when

from climalert.analytics.logs import (
    filter_with_sensor_and_time,
    filter_not_null,
    get_latest_date_start,
)
from climalert.functions.measures import METRICS, null_as_false
from climalert.functions.numbers import variance
from climalert.scaling.lookups import Lookup

MIN_TRAINING_ROWS = 30
MAX_SQUARED_CORRELATION = 0.999

# Approximately the 99.9th percentile of a chi-squared distribution with two degrees of freedom.
ANOMALY_THRESHOLD = 13.8


def score_latest_day(log: DataFrame) -> DataFrame:
    """Score the latest date's readings by squared Mahalanobis distance from earlier dates."""
    complete_readings = filter_not_null(filter_with_sensor_and_time(log), *METRICS)
    is_latest_day = col("reading_time") >= get_latest_date_start(
        complete_readings, "reading_time"
    )
    models = (
        complete_readings.where(~is_latest_day)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("trained_on"),
            avg("temperature").alias("t_mean"),
            avg("humidity").alias("h_mean"),
            variance("temperature").alias("t_var"),
            variance("humidity").alias("h_var"),
            covar_pop("temperature", "humidity").alias("covar"),
        )
    )
    t_var = col("t_var")
    h_var = col("h_var")
    covar = col("covar")
    t = col("temperature") - col("t_mean")
    h = col("humidity") - col("h_mean")
    has_valid_model = (
        (col("trained_on") >= MIN_TRAINING_ROWS)
        & (t_var * h_var > 0)
        & (covar * covar <= MAX_SQUARED_CORRELATION * t_var * h_var)
    )
    distance = (h_var * t * t - 2 * covar * t * h + t_var * h * h) / (
        t_var * h_var - covar * covar
    )
    return (
        Lookup.measured(models)
        .join_to(complete_readings.where(is_latest_day), ["sensor_id"], "left")
        .select(
            "sensor_id",
            "reading_time",
            *METRICS,
            coalesce("trained_on", lit(0)).alias("trained_on"),
            when(has_valid_model, distance).alias("score"),
        )
        .withColumn("anomalous", null_as_false(col("score") > ANOMALY_THRESHOLD))
    )

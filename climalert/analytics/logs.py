"""Reading log filters and aggregations shared by several reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from climalert.functions.times import micros, period_start


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column, using filters that push down to the scan."""
    for column in columns:
        df = df.where(col(column).isNotNull())
    return df


def filter_with_sensor_and_time(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``sensor_id`` and ``reading_time``."""
    return filter_not_null(log, "sensor_id", "reading_time")


def aggregate_by_sensor_minute(log: DataFrame, *aggregations: Column) -> DataFrame:
    """Aggregate temperature readings by sensor and ``minute``, given in epoch microseconds."""
    minute_start = period_start("reading_time", "1 minute").alias("minute")
    per_minute = (
        filter_not_null(filter_with_sensor_and_time(log), "temperature")
        .groupBy("sensor_id", minute_start)
        .agg(*aggregations)
    )
    return per_minute.withColumn("minute", micros(col("minute")))


def get_latest_date_start(df: DataFrame, time_col: str) -> Column:
    """Return the latest date's start as a literal for predicate pushdown, or null if empty."""
    latest_date = df.agg(F.max(time_col).cast("date").cast("string")).first()[0]
    return lit(latest_date).cast("timestamp_ntz")

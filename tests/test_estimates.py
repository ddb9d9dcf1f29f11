"""Tests that approximate reports stay within their error bounds."""

from math import ceil, floor

from pyspark.sql.functions import col, lit

from climalert.analytics import summaries
from climalert.functions.times import from_micros
from climalert.plans import sensors, sensors_sql, stream_jobs, stream_jobs_sql
from tests.support.comparing import run_sql


def is_approx_quantile(estimate, quantile: float, sorted_values: list) -> bool:
    """Return whether the estimate is one of the values and has a rank error within 0.5%."""
    min_rank = floor((quantile - 0.005) * len(sorted_values))
    max_rank = ceil((quantile + 0.005) * len(sorted_values))
    return estimate in sorted_values[max(min_rank, 1) - 1 : max_rank]


def index_by_key(table, *key_columns: str) -> dict:
    return {
        tuple(row[column] for column in key_columns): row for row in table.to_pylist()
    }


def test_active_sensors(spark, snapshot):
    key_columns = ("grain", "period_start")
    exact = index_by_key(
        run_sql(sensors_sql.EXACT_ACTIVE_SENSORS, snapshot), *key_columns
    )
    approx = index_by_key(
        sensors.approx_active_sensors(spark, snapshot).toArrow(), *key_columns
    )
    assert approx.keys() == exact.keys()
    for period, row in exact.items():
        assert approx[period]["readings"] == row["readings"]
        for column in ("sensors", "alerting_sensors"):
            assert abs(approx[period][column] - row[column]) <= 0.05 * row[column]


def test_measure_quantiles(spark, snapshot):
    key_columns = ("sensor_id", "metric")
    exact = index_by_key(run_sql(sensors_sql.SORTED_MEASURES, snapshot), *key_columns)
    approx = index_by_key(
        sensors.approx_measure_quantiles(spark, snapshot).toArrow(), *key_columns
    )
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        assert row["readings"] == len(exact[key]["measures"])
        for column, quantile in summaries.QUANTILES.items():
            assert is_approx_quantile(row[column], quantile, exact[key]["measures"])


def test_delay_quantiles(spark, snapshot):
    exact = index_by_key(
        run_sql(stream_jobs_sql.SORTED_DELAYS_BY_HOUR, snapshot), "hour_start"
    )
    estimates_df = stream_jobs.stream_approx_delay_quantiles(spark, snapshot)
    approx = index_by_key(estimates_df.toArrow(), "hour_start")
    assert approx.keys() == exact.keys()
    for hour, row in approx.items():
        delays = exact[hour]["delays"]
        assert (row["readings"], row["max_delay"]) == (len(delays), delays[-1])
        for column, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert is_approx_quantile(row[column], quantile, delays)


def test_error_bounds_hold_when_sketches_are_compressed(spark):
    num_rows = 400_000
    readings_df = spark.range(num_rows, numPartitions=16).select(
        col("id").alias("sensor_id"),
        from_micros(col("id")).alias("reading_time"),
        (col("id") * 7919 % num_rows).cast("int").alias("temperature"),
        lit(None).cast("int").alias("humidity"),
    )
    for period_row in summaries.estimate_active_sensors(readings_df).collect():
        assert abs(period_row.sensors - num_rows) <= 0.05 * num_rows
    (sensor_row,) = summaries.estimate_measure_quantiles(
        readings_df.withColumn("sensor_id", lit(1))
    ).collect()
    for column, quantile in summaries.QUANTILES.items():
        assert is_approx_quantile(sensor_row[column], quantile, range(num_rows))

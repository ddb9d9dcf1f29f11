"""Reports on single-reading limit breaches: top sensors, time in breach and threshold sweeps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from climalert.analytics.logs import filter_with_sensor_and_time
from climalert.functions.measures import (
    null_as_false,
    is_humidity_out_of_range,
    is_too_hot,
)
from climalert.functions.numbers import clamp, floor_to
from climalert.functions.times import DAY, SECOND, from_micros, micros, period_start
from climalert.scaling.sequences import TIME_BLOCK_SIZE, aggregate_into_blocks
from climalert.settings import Limits


def sweep_thresholds(
    log: DataFrame,
    temperature_range: tuple[int, int] = (25, 45),
    humidity_range: tuple[int, int] = (15, 85),
) -> DataFrame:
    """Count the alerts and alerting sensors for each integer threshold in the given ranges.

    Alert counts depend only on value frequencies, and sensor counts only on each sensor's min and
    max. One scan computes both, and only that small summary is compared with the thresholds.
    """
    bucket_columns = {
        "t_cell": clamp(
            col("temperature"), temperature_range[0], temperature_range[1] + 1
        ),
        "h_cell": clamp(col("humidity"), humidity_range[0] - 1, humidity_range[1] + 1),
    }
    is_bucket_row = grouping("sensor_id") == 1
    summary = (
        log.withColumns(bucket_columns)
        .withColumns({"temperature": col("t_cell"), "humidity": col("h_cell")})
        .groupingSets(
            [["sensor_id"], list(bucket_columns)], "sensor_id", *bucket_columns
        )
        .agg(
            F.max("temperature").alias("t_max"),
            F.min("humidity").alias("h_min"),
            F.max("humidity").alias("h_max"),
            when(is_bucket_row, count("*")).otherwise(0).alias("readings"),
        )
        .groupBy("t_max", "h_min", "h_max")
        .agg(F.sum("readings").alias("readings"), count("sensor_id").alias("sensors"))
    )
    # A placeholder row ensures every threshold appears even if the log is empty.
    placeholder = log.sparkSession.range(1).select(
        lit(0).alias("readings"), lit(0).alias("sensors")
    )

    def build_limit_spec(
        name: str, extreme_col: str, direction: int, bounds: tuple[int, int]
    ) -> Column:
        return struct(
            lit(name).alias("limit_kind"),
            col(extreme_col).alias("extreme"),
            lit(direction).alias("direction"),
            sequence(lit(bounds[0]), lit(bounds[1])).alias("thresholds"),
        )

    limit_specs = array(
        build_limit_spec("temperature_above", "t_max", 1, temperature_range),
        build_limit_spec("humidity_below", "h_min", -1, humidity_range),
        build_limit_spec("humidity_above", "h_max", 1, humidity_range),
    )
    is_breach = (col("extreme") - col("threshold")) * col("direction") > 0
    alert_count = _sum_if("readings", is_breach)
    non_null_count = _sum_if("readings", col("extreme").isNotNull())
    return (
        summary.unionByName(placeholder, allowMissingColumns=True)
        .select("readings", "sensors", inline(limit_specs))
        .withColumn("threshold", explode("thresholds"))
        .groupBy("limit_kind", "threshold")
        .agg(
            alert_count.alias("alerts"),
            _sum_if("sensors", is_breach).alias("sensors"),
            try_divide(alert_count, non_null_count).alias("alert_share"),
        )
    )


def rank_top_alerting_sensors(
    log: DataFrame, limits: Limits = Limits(), top_n: int = 10
) -> DataFrame:
    """Return the top sensors by alert count per date, with their share of that date's alerts.

    The daily total is ranked together with the sensors and so gets place 0. Spark keeps only each
    task's top rows before the shuffle, so no task processes all sensors for a date.
    """
    group_keys = ["reading_date", "sensor_id"]
    dated_readings = filter_with_sensor_and_time(log).withColumn(
        "reading_date", col("reading_time").cast("date")
    )
    daily_counts = dated_readings.groupBy(*group_keys).agg(
        (
            count_if(is_too_hot(limits)) + count_if(is_humidity_out_of_range(limits))
        ).alias("alerts"),
        count("*").alias("readings"),
    )
    date_window = Window.partitionBy("reading_date")
    rank_window = date_window.orderBy(desc("alerts"), asc_nulls_first("sensor_id"))
    return (
        daily_counts.where(col("alerts") > 0)
        .groupingSets([group_keys, ["reading_date"]], *group_keys)
        .agg(F.sum("alerts").alias("alerts"), F.sum("readings").alias("readings"))
        .withColumn("row", row_number().over(rank_window))
        .where(col("row") <= top_n + 1)
        .withColumn("day_share", col("alerts") / F.max("alerts").over(date_window))
        .withColumn("place", col("row") - 1)
        .where(col("place") > 0)
        .select("reading_date", "place", "sensor_id", "alerts", "readings", "day_share")
    )


def time_in_breach(
    log: DataFrame, limits: Limits = Limits(), hold_seconds: int = 60
) -> DataFrame:
    """Return the seconds covered by readings and the seconds in breach, per sensor and date.

    Each second's state is carried forward to the sensor's next reading, up to ``hold_seconds``.
    """
    hold_micros = hold_seconds * SECOND
    start = col("at")
    end = col("until")
    readings = filter_with_sensor_and_time(log).withColumn(
        "at", micros(period_start("reading_time", "1 second"))
    )
    breach_aggs = {
        "hot": bool_or(null_as_false(is_too_hot(limits))),
        "humidity_out": bool_or(null_as_false(is_humidity_out_of_range(limits))),
    }
    next_start = lead("at").over(Window.partitionBy("sensor_id", "block").orderBy("at"))
    day_starts = sequence(floor_to(start, DAY), floor_to(end - 1, DAY), lit(DAY))
    overlap_micros = least(end, col("day") + DAY) - greatest(start, col("day"))
    return (
        aggregate_into_blocks(
            readings,
            ["sensor_id"],
            "at",
            TIME_BLOCK_SIZE,
            breach_aggs,
            bool_or,
            look_ahead=hold_micros,
        )
        .withColumn("until", least(next_start, start + hold_micros))
        .where("own")
        .withColumn("day", explode(day_starts))
        .withColumn("seconds", (overlap_micros / SECOND).cast("bigint"))
        .groupBy("sensor_id", "day")
        .agg(
            F.sum("seconds").alias("covered_seconds"),
            _sum_if("seconds", col("hot")).alias("hot_seconds"),
            _sum_if("seconds", col("humidity_out")).alias("humidity_out_seconds"),
        )
        .withColumn("day", from_micros(col("day")).cast("date"))
        .withColumnRenamed("day", "reading_date")
    )


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))

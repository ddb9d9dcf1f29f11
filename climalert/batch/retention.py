"""Date-partitioned raw reading history and its retention policy.

All readings from the most recent dates are retained. Older readings are retained only if they
raised an alert or were reported by the same sensor shortly before or after one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when

from climalert.analytics.logs import filter_with_sensor_and_time, filter_not_null
from climalert.functions.measures import breaches_any_limit
from climalert.functions.numbers import floor_to
from climalert.functions.times import SECOND, micros, seconds_interval
from climalert.scaling.lookups import Lookup
from climalert.schemas import LOGGED_READING_SCHEMA
from climalert.settings import Settings
from climalert.sources.files import materialize
from climalert.sources.reading_log import read_log
from climalert.sources.tables import PartitionedTable

RAW_HISTORY = PartitionedTable(
    "raw_reading_history",
    f"{LOGGED_READING_SCHEMA}, is_reading boolean, reading_date date",
    ("reading_date",),
    never_null="is_reading",
)


def store_log(spark: SparkSession, settings: Settings) -> None:
    """Store every row of the reading log, overwriting the date partitions it covers."""
    extra_columns = {
        "is_reading": lit(True),
        "reading_date": col("reading_time").cast("date"),
    }
    RAW_HISTORY.at(settings).replace_partitions(
        read_log(spark, settings).withColumns(extra_columns)
    )


def expire_readings(spark: SparkSession, settings: Settings) -> int:
    """Delete old readings other than alerts and their context, and return the number deleted.

    Recent partitions, the null-date partition and those with nothing to delete are not rewritten.
    """
    table = RAW_HISTORY.at(settings)
    context_seconds = settings.retention.context_seconds
    cutoff_date = _get_retention_cutoff_date(table.read(spark), settings)
    max_alert_date = (
        cutoff_date.cast("timestamp_ntz") + seconds_interval(context_seconds)
    ).cast("date")
    is_old = col("reading_date") < cutoff_date
    is_alert = breaches_any_limit(settings.limits)

    def select_alerts_with_context(history: DataFrame) -> DataFrame:
        alerts = history.where(is_alert & (col("reading_date") <= max_alert_date))
        context = filter_near_alerts(
            history.where(is_old & ~is_alert), alerts, context_seconds
        )
        return alerts.where(is_old).unionByName(context)

    return table.thin_out(spark, is_old, select_alerts_with_context)


def retained_readings(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the history after expiry, with ``kept_as`` set to undated, recent, alert or context."""
    history = RAW_HISTORY.load(spark, settings)
    retention_reason = (
        when(col("reading_time").isNull(), "undated")
        .when(
            col("reading_date") >= _get_retention_cutoff_date(history, settings),
            "recent",
        )
        .when(breaches_any_limit(settings.limits), "alert")
        .otherwise("context")
    )
    return history.withColumn("kept_as", retention_reason).drop(
        "is_reading", "reading_date"
    )


def filter_near_alerts(
    readings: DataFrame, alerts: DataFrame, span_seconds: int
) -> DataFrame:
    """Return the readings within ``span_seconds`` of an alert from the same sensor.

    This is a binned range join with bins as wide as the span. Within a bin, the alert ranges merge
    into a prefix ending at ``until`` and a suffix starting at ``since``, so each reading joins to
    at most one row regardless of alert density.
    """
    span = span_seconds * SECOND
    timestamp = micros(col("reading_time"))
    bin_width = max(span, 1)
    bin_offset = col("step").cast("bigint")
    alert_ranges = (
        filter_with_sensor_and_time(alerts)
        .withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(
            "sensor_id",
            (floor_to(timestamp, bin_width) + bin_offset * bin_width).alias("slot"),
        )
        .agg(
            F.min(when(bin_offset <= 0, timestamp - span)).alias("since"),
            F.max(when(bin_offset > 0, timestamp + span)).alias("until"),
        )
    )
    binned_readings = filter_with_sensor_and_time(readings).withColumn(
        "slot", floor_to(timestamp, bin_width)
    )
    joined = Lookup.measured(materialize(alert_ranges)).join_to(
        binned_readings, ["sensor_id", "slot"]
    )
    return joined.where(
        (timestamp >= col("since")) | (timestamp <= col("until"))
    ).select(*readings.columns)


def _get_retention_cutoff_date(history: DataFrame, settings: Settings) -> Column:
    """Return the earliest fully retained date, or null if there are no dated readings.

    The result is a literal so that scans can use partition pruning.
    """
    dates = filter_not_null(history, "reading_date").select("reading_date").distinct()
    recent_dates = dates.orderBy(desc("reading_date")).limit(
        settings.retention.recent_dates
    )
    return lit(recent_dates.agg(F.min("reading_date").cast("string")).first()[0]).cast(
        "date"
    )

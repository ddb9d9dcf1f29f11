"""Backfill tables from the reading log. A rerun overwrites the partitions in its scope."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from climalert.analytics.summaries import build_rollups
from climalert.functions.times import seconds_interval
from climalert.operators.reading_alerts import generate_alerts
from climalert.operators.rules import RuleSet
from climalert.operators.windows import window_averages
from climalert.settings import Settings
from climalert.sources.reading_log import read_log
from climalert.sources.rule_file import read_rule_file
from climalert.sources.tables import PartitionedTable

WINDOW_ALERTS = PartitionedTable(
    "window_alert_history",
    "alert_date date, window_start timestamp_ntz, window_end timestamp_ntz, t_avg double, "
    "h_avg double, code string, message string, metric string, rule_id string",
    ("alert_date",),
    never_null="window_start",
)

READING_ALERTS = PartitionedTable(
    "reading_alert_history",
    "topic string, building_id bigint, reading_time timestamp_ntz, alert string",
    ("topic",),
    never_null="alert",
    clustered=True,
)

ROLLUPS = PartitionedTable(
    "reading_rollups",
    "grain string, sensor_id bigint, period_start timestamp_ntz, readings bigint, "
    "t_min int, t_avg double, t_max int, h_min int, h_avg double, h_max int, "
    "temperature_alerts bigint, humidity_alerts bigint, period_date date",
    ("grain", "period_date"),
    never_null="readings",
)


def backfill_window_alerts(
    spark: SparkSession, settings: Settings, dates: Sequence[date] = ()
) -> None:
    """Backfill window alerts for the given dates (default: all) using the current rules."""
    rules = RuleSet.of(read_rule_file(spark, settings.path("rule_file")))
    log = _read_log_for_dates(
        spark, settings, dates, overhang_seconds=settings.windows.length_seconds
    )
    alerts = rules.alerts(window_averages(log, "reading_time", settings.windows))
    alerts = alerts.withColumn("alert_date", col("window_start").cast("date"))
    partition_filter = _date_filter("alert_date", dates)
    WINDOW_ALERTS.at(settings).replace_where(
        alerts.where(partition_filter), partition_filter
    )


def backfill_reading_alerts(spark: SparkSession, settings: Settings) -> None:
    """Backfill timestamped single-reading alerts from the full log, partitioned by topic."""
    alerts = generate_alerts(
        read_log(spark, settings), settings.limits, settings.topics
    )
    READING_ALERTS.at(settings).replace_where(alerts, lit(True))


def backfill_rollups(
    spark: SparkSession, settings: Settings, dates: Sequence[date] = ()
) -> None:
    """Backfill minute, hour and day rollups per sensor for the given dates (default: all)."""
    rollups = build_rollups(
        _read_log_for_dates(spark, settings, dates), settings.limits
    )
    rollups = rollups.withColumn("period_date", col("period_start").cast("date"))
    partition_filter = _date_filter("period_date", dates)
    ROLLUPS.at(settings).replace_where(
        rollups.where(partition_filter), partition_filter
    )


def _date_filter(column: str, dates: Sequence[date]) -> Column:
    return col(column).isin(list(dates)) if dates else lit(True)


def _read_log_for_dates(
    spark: SparkSession,
    settings: Settings,
    dates: Sequence[date],
    overhang_seconds: int = 0,
) -> DataFrame:
    """Read the log for ``dates``, using a range filter to allow Parquet predicate pushdown."""
    log = read_log(spark, settings)
    if not dates:
        return log
    start = lit(min(dates)).cast("timestamp_ntz")
    end = lit(max(dates) + timedelta(days=1)).cast("timestamp_ntz") + seconds_interval(
        overhang_seconds
    )
    return log.where((col("reading_time") >= start) & (col("reading_time") < end))

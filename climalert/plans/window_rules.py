"""Batch query plans for window averages and alert rule evaluation on a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from climalert.analytics import alert_history, robust_averages, rule_coverage
from climalert.operators import window_alerts as alert_messages
from climalert.operators import windows as sliding
from climalert.operators.readings import good_readings
from climalert.operators.rules import RuleSet, check_rules
from climalert.operators.window_alerts import ALERT_COLUMNS
from climalert.settings import Limits, Topics, Windows
from climalert.sources.snapshot import read_table

HOURLY_WINDOWS = Windows(length_seconds=3600, slide_seconds=1800)


def window_averages(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Average the sensor topic's temperature and humidity per window, across all sensors."""
    readings = good_readings(read_table(spark, data_dir, "sensor_messages"))
    return sliding.window_averages(readings, "event_time", windows)


def window_alerts(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute the sensor topic's window alerts in one batch, with each alert's rule and metric."""
    alerts = _rules(spark, data_dir).alerts(window_averages(spark, data_dir, windows))
    return alerts.select(*ALERT_COLUMNS, "metric", "rule_id")


def window_rule_grid(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Evaluate every rule against every window to explain why alerts did or did not fire."""
    evaluations = _rules(spark, data_dir).explain(
        window_averages(spark, data_dir, windows)
    )
    return evaluations.drop("window_end", "readings")


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ranges of the current and draft rules, reporting whether each can fire."""
    current, draft = [
        check_rules(read_table(spark, data_dir, table)).select(
            lit(name).alias("rule_file"), "*"
        )
        for name, table in (("current", "alert_rules"), ("draft", "draft_rules"))
    ]
    return current.union(draft)


def encode_window_alerts(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Encode the reading log's deduplicated window alerts as messages with idempotency keys."""
    alerts = alert_messages.deduplicate_alerts(_logged_alerts(spark, data_dir, windows))
    key = alert_messages.idempotency_key()
    return alert_messages.encode(alerts, Topics().window_alerts, key).select(
        "msg_key",
        "msg_value",
        "window_start",
        "metric",
        "code",
        "message",
        "t_avg",
        "h_avg",
    )


def hourly_window_alerts(
    spark: SparkSession, data_dir: str, windows: Windows = HOURLY_WINDOWS
) -> DataFrame:
    """Evaluate the rules over long windows of the reading log to detect sustained conditions."""
    return _logged_alerts(spark, data_dir, windows).select(
        *ALERT_COLUMNS, "metric", "readings"
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Merge consecutive alerting windows into episodes with start, end and min/max averages."""
    return alert_history.find_alert_episodes(
        _log(spark, data_dir), _rules(spark, data_dir), windows
    )


def rule_change_backtest(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Backtest the draft rules on the reading log, counting the alerts gained and lost."""
    current = _rules(spark, data_dir)
    draft = _rules(spark, data_dir, "draft_rules")
    return alert_history.backtest_rules(_log(spark, data_dir), current, draft, windows)


def rule_usage(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Count how often each rule fires on the reading log to find unused and redundant rules."""
    return rule_coverage.summarize_rule_usage(
        _log(spark, data_dir), _rules(spark, data_dir), windows
    )


def measure_outages(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Find site-wide gaps in each metric, during which no window rule could have fired on it."""
    return rule_coverage.find_outages(_log(spark, data_dir), windows)


def alert_contributors(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Attribute each site-wide window alert to its contributing sensors."""
    return alert_history.find_alert_contributors(
        _log(spark, data_dir), _rules(spark, data_dir), windows
    )


def masked_reading_alerts(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = Limits(),
    windows: Windows = Windows(),
) -> DataFrame:
    """Find single-reading alerts that are masked by site-wide averaging."""
    readings = _log(spark, data_dir)
    rules = _rules(spark, data_dir)
    return alert_history.find_masked_breaches(readings, rules, limits, windows)


def late_alert_corrections(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Return the alerts to raise or retract because of late-arriving readings."""
    readings = good_readings(read_table(spark, data_dir, "sensor_messages"))
    return alert_history.compute_late_corrections(
        readings, _rules(spark, data_dir), windows
    )


def sensor_balanced_averages(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute window averages with every sensor weighted equally."""
    return robust_averages.compute_balanced_averages(_log(spark, data_dir), windows)


def clipped_window_averages(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute sigma-clipped window averages, excluding outliers that could trigger a rule."""
    return robust_averages.compute_sigma_clipped_averages(
        _log(spark, data_dir), windows
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _rules(spark: SparkSession, data_dir: str, table: str = "alert_rules") -> RuleSet:
    return RuleSet.of(read_table(spark, data_dir, table))


def _logged_alerts(spark: SparkSession, data_dir: str, windows: Windows) -> DataFrame:
    averages = sliding.window_averages(_log(spark, data_dir), "reading_time", windows)
    return _rules(spark, data_dir).alerts(averages)

"""Window alert reports: episodes, backtests, contributors, masked breaches and late corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from climalert.analytics.logs import filter_not_null
from climalert.functions.measures import explode_metrics
from climalert.functions.times import DAY, SECOND, from_micros, micros, seconds_interval
from climalert.operators.reading_alerts import find_breaches
from climalert.operators.rules import RuleSet, unpivot_averages
from climalert.operators.windows import (
    pane_start,
    sensor_window_sums,
    sliding_window,
    window_averages,
)
from climalert.scaling.lookups import Lookup
from climalert.scaling.sequences import collapse_consecutive_runs
from climalert.settings import Limits, Windows
from climalert.sources.files import materialize


def find_alert_episodes(
    log: DataFrame, rules: RuleSet, windows: Windows = Windows()
) -> DataFrame:
    """Find runs of consecutive windows in which a code fires, with their min and max averages."""
    alerts = rules.matching_codes(
        unpivot_averages(window_averages(log, "reading_time", windows))
    )
    min_max_aggs = {"t_low": F.min, "t_high": F.max, "h_low": F.min, "h_high": F.max}
    alerts = alerts.select(
        "code",
        micros(col("window_start")).alias("at"),
        *[col("t_avg").alias(name) for name in ("t_low", "t_high")],
        *[col("h_avg").alias(name) for name in ("h_low", "h_high")],
    ).distinct()
    slide_micros = windows.slide_seconds * SECOND
    runs = collapse_consecutive_runs(
        alerts, ["code"], "at", DAY, max_gap=slide_micros, summaries=min_max_aggs
    )
    return runs.select(
        "code",
        from_micros(col("run_first")).alias("episode_start"),
        (from_micros(col("run_last")) + seconds_interval(windows.length_seconds)).alias(
            "episode_end"
        ),
        col("run_length").alias("windows"),
        *min_max_aggs,
    )


def backtest_rules(
    log: DataFrame,
    current_rules: RuleSet,
    draft_rules: RuleSet,
    windows: Windows = Windows(),
) -> DataFrame:
    """Count alerting windows per code under each rule set, and those the draft gains or loses."""
    averages = unpivot_averages(window_averages(log, "reading_time", windows))
    averages = draft_rules.with_codes(
        current_rules.with_codes(averages, "current"), "draft"
    )
    alerts = (
        averages.withColumn("code", explode(array_union("current", "draft")))
        .groupBy("window_start", "code")
        .agg(
            bool_or(array_contains("current", col("code"))).alias("now"),
            bool_or(array_contains("draft", col("code"))).alias("then"),
        )
    )
    all_codes = filter_not_null(
        current_rules.cells.select("code").union(draft_rules.cells.select("code")),
        "code",
    )
    in_current, in_draft = col("now"), col("then")
    return (
        alerts.unionByName(all_codes, allowMissingColumns=True)
        .groupBy("code")
        .agg(
            count_if(in_current).alias("current_windows"),
            count_if(in_draft).alias("draft_windows"),
            count_if(in_draft & ~in_current).alias("gained"),
            count_if(in_current & ~in_draft).alias("lost"),
        )
    )


def find_alert_contributors(
    log: DataFrame, rules: RuleSet, windows: Windows = Windows()
) -> DataFrame:
    """Return each site-wide alert's matching sensor count and its lowest and highest sensors.

    Site and sensor averages are derived from the same per-sensor sums and matched against the rules
    in one pass. Only site rows set ``sensors``, so a null there means the code raised no alert.
    """
    metric_sums = explode_metrics(
        total=("t_sum", "h_sum"), values=("t_count", "h_count")
    )
    sensor_averages = (
        materialize(sensor_window_sums(log, windows))
        .select("window_start", "sensor_id", metric_sums)
        .where(col("values") > 0)
        .withColumn("average", col("total") / col("values"))
    )
    has_sensor_id = col("sensor_id").isNotNull()
    lowest = F.min(when(has_sensor_id, struct("average", "sensor_id")))
    highest = F.min(when(has_sensor_id, struct(-col("average"), "sensor_id")))
    site_averages = sensor_averages.groupBy("window_start", "metric").agg(
        (F.sum("total") / F.sum("values")).alias("average"),
        count("sensor_id").alias("sensors"),
        lowest["sensor_id"].alias("lowest_sensor"),
        highest["sensor_id"].alias("highest_sensor"),
    )
    return (
        rules.matching_codes(
            site_averages.unionByName(sensor_averages, allowMissingColumns=True)
        )
        .groupBy("window_start", "code", "metric")
        .agg(
            F.max("sensors").alias("sensors"),
            count("sensor_id").alias("matching_sensors"),
            F.max("lowest_sensor").alias("lowest_sensor"),
            F.max("highest_sensor").alias("highest_sensor"),
        )
        .where(col("sensors").isNotNull())
    )


def find_masked_breaches(
    log: DataFrame,
    rules: RuleSet,
    limits: Limits = Limits(),
    windows: Windows = Windows(),
) -> DataFrame:
    """Find single-reading breaches not covered by a window alert on the same metric.

    Windows consist of whole panes, so a reading is covered if and only if its pane is.
    """
    pane_offsets = range(0, windows.length_seconds, windows.pane_seconds)
    panes = explode(
        array(
            *[col("window_start") + seconds_interval(offset) for offset in pane_offsets]
        )
    )
    alerts = rules.alerts(window_averages(log, "reading_time", windows))
    alerted_panes = Lookup.measured(
        alerts.select("metric", panes.alias("pane")).distinct()
    )
    breaches = find_breaches(log, limits).withColumn(
        "pane", pane_start("reading_time", windows)
    )
    masked_breaches = alerted_panes.join_to(breaches, ["metric", "pane"], "left_anti")
    return masked_breaches.select("sensor_id", "reading_time", "metric", "measured")


def compute_late_corrections(
    readings: DataFrame, rules: RuleSet, windows: Windows = Windows()
) -> DataFrame:
    """Return the alerts to raise or retract once readings sent after window close are included."""
    is_on_time = col("msg_time") <= col("window.end") + seconds_interval(
        windows.lateness_seconds
    )
    averages = (
        readings.withColumn("window", sliding_window("event_time", windows))
        .withColumn("on_time", is_on_time)
        .groupBy(col("window.start").alias("window_start"))
        .agg(
            avg("temperature").alias("t_avg"),
            avg("humidity").alias("h_avg"),
            avg(when(col("on_time"), col("temperature"))).alias("t_early"),
            avg(when(col("on_time"), col("humidity"))).alias("h_early"),
            count_if(~col("on_time")).alias("late_readings"),
        )
        .where(col("late_readings") > 0)
    )
    is_final = col("final")
    column_pairs = (("t_avg", "t_early"), ("h_avg", "h_early"))
    average_exprs = tuple(
        when(is_final, col(final)).otherwise(col(early))
        for final, early in column_pairs
    )
    versions = averages.withColumn("final", explode(array(lit(False), lit(True))))
    return (
        rules.matching_codes(
            versions.select("*", explode_metrics(average=average_exprs))
        )
        .groupBy("window_start", "code", "t_avg", "h_avg", "late_readings")
        .agg(bool_or(is_final).alias("fires"), bool_or(~is_final).alias("fired"))
        .where(col("fires") != col("fired"))
        .withColumn("action", when(col("fires"), "raise").otherwise("retract"))
        .select("window_start", "code", "action", "t_avg", "h_avg", "late_readings")
    )

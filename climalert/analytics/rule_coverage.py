"""Reports on window rule usage and on data outages that prevent rules from firing."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    sha2,
    struct,
    to_json,
    when,
    zeroifnull,
)

from climalert.functions.measures import METRICS, null_as_false, explode_metrics
from climalert.functions.numbers import floor_to, integer_divide
from climalert.functions.times import DAY, SECOND, micros
from climalert.operators.rules import RuleSet
from climalert.operators.windows import aggregate_by_window, window_averages
from climalert.scaling.sequences import with_running_max
from climalert.schemas import RULE_COLUMNS
from climalert.settings import Windows
from climalert.sources.files import materialize


def summarize_rule_usage(
    log: DataFrame, rules: RuleSet, windows: Windows = Windows()
) -> DataFrame:
    """Count the windows in which each distinct rule fires, and report the first and last.

    IDs may be missing or duplicated, so rules are identified by a hash of all their columns.
    ``copies`` counts a rule's occurrences in the file. ``sole_windows`` counts the windows in which
    no other row raises the same code. If it is zero, the row is redundant: removing it does not
    change the codes raised in any window.
    """
    rule_hash = sha2(to_json(struct(*RULE_COLUMNS)), 256)
    hashed_rules = replace(rules, cells=rules.cells.withColumn("id", rule_hash))
    alerts = hashed_rules.alerts(window_averages(log, "reading_time", windows))
    rules_per_code = count("*").over(Window.partitionBy("window_start", "code"))
    usage_stats = (
        alerts.select("window_start", "code", col("rule_id").alias("rule"))
        .distinct()
        .withColumn("sole", rules_per_code == 1)
        .groupBy("rule")
        .agg(
            count("*").alias("windows"),
            count_if("sole").alias("sole_windows"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )
    sole_windows = zeroifnull(when(col("copies") == 1, col("sole_windows")))
    return (
        rules.cells.groupBy(*RULE_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("rule", rule_hash)
        .join(usage_stats, "rule", "left")
        .withColumns({"windows": zeroifnull("windows"), "sole_windows": sole_windows})
        .withColumnRenamed("id", "rule_id")
        .drop("rule")
    )


def find_outages(log: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Find gaps in which no sensor reports a metric for at least one full window.

    No rule can fire on that metric in those ``blind_windows``, regardless of actual conditions. A
    gap at the start or end of the log has a null boundary and extends to the log's first or last
    window. ``windows_with_readings`` counts the affected windows in which sensors did report, which
    distinguishes a failing metric from an inactive site or a years-long gap after a clock reset.
    """

    def time_if_present(metric: str) -> Column:
        return when(col(metric).isNotNull(), col("reading_time"))

    bound_aggs = {
        **{f"first_{metric}": F.min(time_if_present(metric)) for metric in METRICS},
        **{f"last_{metric}": F.max(time_if_present(metric)) for metric in METRICS},
    }
    metric_bounds = explode_metrics(
        first=("first_temperature", "first_humidity"),
        last=("last_temperature", "last_humidity"),
    )
    time_bounds = aggregate_by_window(log, "reading_time", windows, bound_aggs)
    time_bounds = materialize(
        time_bounds.select(micros(col("window_start")).alias("at"), metric_bounds)
    )
    slide = windows.slide_seconds * SECOND
    gap_start = coalesce(
        floor_to(micros(col("last_before")), slide) + slide, F.min("at")
    )
    gap_end = F.max(col("at") + when(col("first").isNull(), slide).otherwise(0))
    # Each gap groups the windows missing the metric with the first window in which it resumes.
    return (
        with_running_max(time_bounds, "last_before", col("last"), ["metric"], "at", DAY)
        .where(~null_as_false(col("first") <= col("last_before")))
        .groupBy("metric", "last_before")
        .agg(
            F.min("first").alias("first_after"),
            integer_divide(gap_end - gap_start, slide).alias("blind_windows"),
            count_if(col("first").isNull()).alias("windows_with_readings"),
        )
        .where(col("blind_windows") > 0)
    )

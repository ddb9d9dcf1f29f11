"""Per-trigger log of the window alert job's messages, for comparing output modes.

In ``complete`` mode the job re-emits every alert on every trigger and drops no readings. In
``update`` mode it emits only changes, and drops late readings whose window has closed.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lit

from climalert.operators.window_alerts import ALERT_COLUMNS, encode
from climalert.operators.windows import closing_window_averages, window_averages
from climalert.settings import Settings
from climalert.sources.tables import AppendOnlyTable
from climalert.streaming.inputs import read_sensor_stream, rules_in_force
from climalert.streaming.runner import StreamOutput, RunReport, run_streams

_AGGREGATORS_BY_MODE = {"complete": window_averages, "update": closing_window_averages}

# Windows that match no rule are logged too, to show when an earlier alert no longer applies.
_LOGS_BY_MODE = {
    mode: AppendOnlyTable(
        f"publication_log_{mode}",
        "matched boolean, msg_key string, msg_value string, window_start timestamp_ntz, "
        "window_end timestamp_ntz, t_avg double, h_avg double, code string, message string, "
        "readings bigint",
    )
    for mode in _AGGREGATORS_BY_MODE
}


def log_publications(spark: SparkSession, settings: Settings) -> dict[str, RunReport]:
    """Run the window alert job in both output modes, storing messages instead of sending them."""
    rules = rules_in_force(spark, settings)
    outputs = []
    for mode, aggregator in _AGGREGATORS_BY_MODE.items():
        averages_df = aggregator(
            read_sensor_stream(spark, settings), "event_time", settings.windows
        )
        messages_df = encode(rules.outcomes(averages_df), settings.topics.window_alerts)
        table = _LOGS_BY_MODE[mode].at(settings)
        outputs.append(StreamOutput(table.name, messages_df, table.append, mode))
    return run_streams(settings, *outputs)


def read_publications(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return each logged message with its ``output_mode``, ``trigger_no`` and ``readings`` count.

    ``send_no`` is the running count of triggers that sent this window and code. ``interim`` is true
    if the window later accepted more readings. ``dropped_readings`` counts the readings that
    arrived after the window closed and are not reflected in any message of that mode.
    """
    log_dfs = [
        table.load(spark, settings).withColumn("output_mode", lit(mode))
        for mode, table in _LOGS_BY_MODE.items()
    ]
    arrived_count = F.max("readings").over(Window.partitionBy("window_start"))
    accepted_count = F.max("readings").over(
        Window.partitionBy("window_start", "output_mode")
    )
    send_window_spec = Window.partitionBy(
        "window_start", "output_mode", "code"
    ).orderBy("batch")
    return (
        reduce(DataFrame.union, log_dfs)
        .withColumn("arrived", arrived_count)
        .withColumn("accepted", accepted_count)
        .where("matched")
        .select(
            "output_mode",
            (col("batch") + 1).alias("trigger_no"),
            "msg_key",
            "msg_value",
            *ALERT_COLUMNS,
            "readings",
            dense_rank().over(send_window_spec).alias("send_no"),
            (col("readings") < col("accepted")).alias("interim"),
            (col("arrived") - col("accepted")).alias("dropped_readings"),
        )
    )

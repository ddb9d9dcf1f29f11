"""Streaming jobs over a folder of CSV event files. Checkpoints ensure no file is read twice."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from climalert.operators import events
from climalert.session import cached
from climalert.settings import Settings
from climalert.sources.event_files import stream_event_lines
from climalert.sources.tables import Batch, ChangelogTable, AppendOnlyTable
from climalert.streaming import horizon
from climalert.streaming.runner import StreamOutput, RunReport, run

EVENTS = AppendOnlyTable(
    "events", "file_name string, id int, event_time timestamp_ntz, event_value string"
)

EVENTS_QUARANTINE = AppendOnlyTable(
    "events_quarantine", "file_name string, line_text string, reason string"
)

EVENT_COUNTS = ChangelogTable(
    "event_window_counts",
    "window_start timestamp_ntz, window_end timestamp_ntz, event_value string, events bigint",
    key=("window_start", "window_end", "event_value"),
)


def ingest_events(spark: SparkSession, settings: Settings) -> RunReport:
    """Load event files into a typed table and quarantine invalid lines."""
    table = EVENTS.at(settings)
    quarantine = EVENTS_QUARANTINE.at(settings)
    is_invalid = col("reason").isNotNull()

    def write_batch(lines: DataFrame, batch: Batch) -> None:
        with cached(lines):
            table.append(lines.where(~is_invalid), batch)
            quarantine.append(lines.where(is_invalid), batch)

    lines = _read_parsed_lines(spark, settings).withColumn(
        "line_text", when(is_invalid, col("line_text"))
    )
    return run(settings, StreamOutput(table.name, lines, write_batch))


def count_events(spark: SparkSession, settings: Settings) -> RunReport:
    """Maintain event counts per value and sliding window. Late events are never dropped."""
    table = EVENT_COUNTS.at(settings)
    # Event lines have no send timestamp, so a clock running ahead cannot be detected.
    window_settings = replace(settings.windows, max_lead_seconds=None)
    lines = _read_parsed_lines(spark, settings)
    aggregations = {"events": count("*")}
    counts = horizon.window_summaries(
        lines, window_settings, settings.stream, aggregations, ["event_value"]
    )
    return run(
        settings,
        StreamOutput(table.name, counts, table.append, "update", large_state=True),
    )


def _read_parsed_lines(spark: SparkSession, settings: Settings) -> DataFrame:
    folder = settings.path("event_folder")
    return events.parse_lines(
        stream_event_lines(spark, folder, settings.stream.files_per_trigger)
    )

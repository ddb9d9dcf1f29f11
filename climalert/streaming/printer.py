"""Stream all alert topics to the console or to a transcript table."""

import logging
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from climalert.operators.window_alerts import with_alert_text
from climalert.scaling.lookups import Lookup
from climalert.scaling.sequences import OFFSET_BLOCK_SIZE, with_preceding_sum
from climalert.session import cached
from climalert.settings import Settings
from climalert.sources import files
from climalert.sources.console import MESSAGES_PER_PIECE
from climalert.sources.endpoints import open_source
from climalert.sources.quarantine import quarantine_table, drop_raw_value_if_valid
from climalert.sources.tables import Batch, AppendOnlyTable, overwrite_partitions
from climalert.streaming.runner import StreamOutput, RunReport, get_checkpoint_path, run

log = logging.getLogger(__name__)

WINDOW_FEED = "window_alerts"
READING_FEED = "reading_alerts"

PRINTER_QUARANTINE = quarantine_table("unprintable_alerts")

TRANSCRIPT = AppendOnlyTable(
    "alert_transcript",
    "run_no int, feed string, topic string, msg_partition int, msg_offset bigint, "
    "earlier_in_batch bigint, alert_text string",
)

_PARTITION_COLUMNS = ("feed", "topic", "msg_partition")
_SORT_COLUMNS = (*_PARTITION_COLUMNS, "msg_offset")


def print_alerts(spark: SparkSession, settings: Settings) -> RunReport:
    """Print all messages from the three alert topics, untruncated, in offset order per partition.

    With ``print_to_transcript``, the executors write the messages to ``TRANSCRIPT`` instead.
    Records that cannot be decoded as text are quarantined and logged. Progress is committed only
    after both steps, so a crash loses no data: the interrupted batch is printed to the console
    again, but appears in the transcript exactly once.
    """
    source = open_source(settings)
    topics = settings.topics
    quarantine = PRINTER_QUARANTINE.at(settings)
    run_no = _register_run(spark, settings)

    def read_feed(feed: str, *topic_names: str) -> DataFrame:
        return source.stream(spark, *topic_names).withColumn("feed", lit(feed))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            valid_count, malformed_count = batch_df.agg(
                count("alert_text"), count("reason")
            ).first()
            texts_df = batch_df.where(col("reason").isNull()).select(
                *_SORT_COLUMNS, "alert_text"
            )
            if valid_count and settings.print_to_transcript:
                _write_transcript(texts_df, TRANSCRIPT.at(settings).path, run_no, batch)
            elif valid_count:
                _print_messages(texts_df, valid_count)
            if malformed_count:
                quarantine.append(batch_df.where(col("reason").isNotNull()), batch)
                log.warning(
                    "%d unreadable alerts were put in %s",
                    malformed_count,
                    quarantine.path,
                )

    alerts_df = read_feed(WINDOW_FEED, topics.window_alerts).union(
        read_feed(READING_FEED, *topics.reading_alerts)
    )
    decoded_df = drop_raw_value_if_valid(
        with_alert_text(alerts_df).withColumnRenamed("problem", "reason")
    )
    return run(settings, StreamOutput("alert_printer", decoded_df, write_batch))


def read_transcript(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the transcript, adding ``print_no``, a sequence number per run and topic partition."""
    transcript_df = TRANSCRIPT.load(spark, settings)
    join_keys = ["run_no", *_PARTITION_COLUMNS, "batch"]
    running_total = F.sum("count").over(
        Window.partitionBy("run_no", *_PARTITION_COLUMNS).orderBy("batch")
    )
    batch_counts_df = transcript_df.groupBy(*join_keys).count()
    batch_starts_df = batch_counts_df.select(
        *join_keys, (running_total - col("count") + 1).alias("first")
    )
    joined_df = Lookup.measured(files.materialize(batch_starts_df)).join_to(
        transcript_df, join_keys
    )
    print_no = (col("first") + col("earlier_in_batch")).alias("print_no")
    return joined_df.select("run_no", *_SORT_COLUMNS, print_no, "alert_text")


def _register_run(spark: SparkSession, settings: Settings) -> int:
    """Record this job start and return its run number. Runs that print nothing also count."""
    marker_dir = get_checkpoint_path(settings, "alert_printer_starts")
    run_no = files.count_paths(spark, f"{marker_dir}/*") + 1
    files.write_bytes(spark, f"{marker_dir}/{run_no}", b"")
    return run_no


def _print_messages(texts_df: DataFrame, message_count: int) -> None:
    """Print messages one Spark partition at a time, so the batch need not fit in driver memory."""
    partitioned_df = texts_df.repartitionByRange(
        ceil(message_count / MESSAGES_PER_PIECE), *_SORT_COLUMNS
    )
    for row in partitioned_df.sortWithinPartitions(*_SORT_COLUMNS).toLocalIterator():
        print(
            f"{row.topic}[{row.msg_partition}]@{row.msg_offset}\t{row.alert_text}",
            flush=True,
        )


def _write_transcript(
    texts_df: DataFrame, path: str, run_no: int, batch: Batch
) -> None:
    """Write a batch of messages to the transcript.

    Messages are numbered in offset blocks, so no single task processes a whole topic partition.
    """
    numbered_df = with_preceding_sum(
        texts_df,
        "earlier_in_batch",
        lit(1),
        _PARTITION_COLUMNS,
        "msg_offset",
        OFFSET_BLOCK_SIZE,
    )
    transcript_df = numbered_df.withColumns({"run_no": lit(run_no), **batch.columns()})
    sorted_df = transcript_df.sortWithinPartitions("writer", "batch", *_SORT_COLUMNS)
    overwrite_partitions(sorted_df, path, "writer", "batch")

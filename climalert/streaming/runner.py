"""Start, monitor and stop a job's streaming queries."""

import logging
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from climalert.functions.times import parse_reported_watermark
from climalert.session import session_options
from climalert.settings import Settings, Stream
from climalert.sources.tables import Batch
from climalert.streaming.tuning import build_stream_options

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.02
_POLLS_PER_REPORT = 50
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamOutput:
    """A streaming query definition. ``name`` is also its directory under ``checkpoint_root``.

    ``write`` is called for every micro-batch, and again with the same ``Batch`` after a failure.
    ``large_state`` indicates that state grows with the data. ``trigger_seconds`` is the default
    trigger interval for a live run, used when the settings do not specify one.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, Batch], None]
    mode: str = "append"
    large_state: bool = False
    trigger_seconds: int = 0


@dataclass
class RunReport:
    """Metrics for one run of a streaming query.

    ``late_rows`` counts the rows, or per-task partial window aggregates, dropped by the watermark.
    ``state_rows`` is not tracked for large state. ``counters`` sums observed metrics.
    """

    batches: int = 0
    last_batch: int = -1
    records: int = 0
    late_rows: int = 0
    state_rows: int = 0
    watermark: datetime | None = None
    counters: Counter = field(default_factory=Counter)

    def add(self, progress: StreamingQueryProgress) -> None:
        """Record and log the metrics of a completed micro-batch."""
        late_rows = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        self.batches += 1
        self.last_batch = progress.batchId
        self.records += progress.numInputRows
        self.late_rows += late_rows
        self.state_rows = sum(
            operator.numRowsTotal for operator in progress.stateOperators
        )
        if watermark := progress.eventTime.get("watermark"):
            self.watermark = parse_reported_watermark(watermark)
        for metrics in progress.observedMetrics.values():
            self.counters.update(metrics.asDict())
        log.log(
            logging.WARNING if late_rows else logging.INFO,
            "%s: batch %d read %d records and dropped %d late rows or window updates",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            late_rows,
        )


def run(settings: Settings, output: StreamOutput) -> RunReport:
    """Run one query from its checkpoint until it drains its input, fails or is interrupted."""
    return run_streams(settings, output)[output.name]


def run_streams(settings: Settings, *outputs: StreamOutput) -> dict[str, RunReport]:
    """Run queries as one job, stopping all of them on an interrupt or if any one fails.

    In-flight batches may still commit after an interrupt. A live job treats the interrupt as a
    normal shutdown; drain mode re-raises it because the run is incomplete. Failures are logged and
    re-raised.
    """
    spark = outputs[0].rows.sparkSession
    reports = {output.name: RunReport() for output in outputs}
    queries: list[StreamingQuery] = []
    large_state = any(output.large_state for output in outputs)
    with session_options(spark, build_stream_options(spark, settings, large_state)):
        try:
            for output in outputs:
                queries.append(_start(settings, output))
            _monitor_queries(queries, reports)
        except KeyboardInterrupt:
            log.warning("%s: interrupted, stopping", ", ".join(reports))
            _stop_between_batches(queries, settings.stream.stop_grace_seconds)
            if settings.stream.drain:
                raise
        except Exception:
            log.exception("%s: failed, stopping", ", ".join(reports))
            raise
        finally:
            for query in queries:
                query.stop()
    for query in queries:
        _update_report(reports[query.name], query)
    return reports


def get_checkpoint_path(settings: Settings, name: str) -> str:
    """Return the checkpoint directory for the named query."""
    return f"{settings.path('checkpoint_root').rstrip('/')}/{name}"


def trigger(stream: Stream, default_seconds: int) -> dict[str, bool | str]:
    """Return the keyword arguments for ``DataStreamWriter.trigger``."""
    if stream.drain:
        return {"availableNow": True}
    seconds = (
        default_seconds if stream.trigger_seconds is None else stream.trigger_seconds
    )
    return {"processingTime": f"{seconds} seconds"}


def _start(settings: Settings, output: StreamOutput) -> StreamingQuery:
    spark = output.rows.sparkSession
    aqe_enabled = spark.conf.get(_AQE_ENABLED_KEY)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Streaming disables AQE, but the batch jobs inside foreachBatch need it to handle skew.
        with session_options(batch_df.sparkSession, {_AQE_ENABLED_KEY: aqe_enabled}):
            output.write(batch_df, Batch(query_id, batch_id))

    return (
        output.rows.writeStream.queryName(output.name)
        .outputMode(output.mode)
        .option("checkpointLocation", get_checkpoint_path(settings, output.name))
        .trigger(**trigger(settings.stream, output.trigger_seconds))
        .foreachBatch(write_batch)
        .start()
    )


def _monitor_queries(
    queries: list[StreamingQuery], reports: dict[str, RunReport]
) -> None:
    """Poll the queries and update their reports until all terminate or one fails.

    Waits in Python because an interrupt during a JVM call would break the Py4J connection.
    """
    for poll_count in count(1):
        terminated_queries = [query for query in queries if not query.isActive]
        for query in terminated_queries:
            query.awaitTermination()
        if len(terminated_queries) == len(queries):
            return
        if poll_count % _POLLS_PER_REPORT == 0:
            for query in queries:
                _update_report(reports[query.name], query)
        time.sleep(_POLL_SECONDS)


def _stop_between_batches(queries: list[StreamingQuery], grace_seconds: int) -> None:
    """Stop each query once its in-flight batch completes, waiting up to ``grace_seconds``.

    An aborted batch is replayed on restart, which would send duplicates to the broker.
    """
    deadline = time.monotonic() + grace_seconds
    last_batch_ids = {
        query.name: _get_last_completed_batch_id(query.lastProgress)
        for query in queries
    }
    while any(query.isActive for query in queries) and time.monotonic() < deadline:
        for query in queries:
            batch_completed = (
                _get_last_completed_batch_id(query.lastProgress)
                > last_batch_ids[query.name]
            )
            if query.isActive and (
                batch_completed or not query.status["isTriggerActive"]
            ):
                query.stop()
        time.sleep(_POLL_SECONDS)


def _update_report(report: RunReport, query: StreamingQuery) -> None:
    if _get_last_completed_batch_id(query.lastProgress) > report.last_batch:
        for progress in query.recentProgress:
            if (
                _get_last_completed_batch_id(progress)
                == progress.batchId
                > report.last_batch
            ):
                report.add(progress)


def _get_last_completed_batch_id(progress: StreamingQueryProgress | None) -> int:
    if progress is None:
        return -1
    # An idle trigger reports the ID of the next batch, which has not run yet.
    return (
        progress.batchId if "addBatch" in progress.durationMs else progress.batchId - 1
    )

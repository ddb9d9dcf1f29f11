"""Console sink."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame

from climalert.session import cached
from climalert.sources.folders import FolderTopics
from climalert.sources.tables import Batch

MESSAGES_PER_PIECE = 10_000


@dataclass(frozen=True)
class ConsoleSink:
    """A sink that prints each batch's message count, followed by every message untruncated.

    Messages are fetched to the driver one partition at a time, whereas Spark's built-in console
    sink collects the whole batch. ``preview_rows`` limits how many are shown. If ``transcript`` is
    set, all messages are also written to it.
    """

    preview_rows: int | None = None
    transcript: FolderTopics | None = None

    def send(self, messages: DataFrame, batch: Batch) -> None:
        """Print one batch and write it to the transcript, if configured."""
        with cached(messages):
            if self.transcript:
                self.transcript.send(messages, batch)
            count, key_values = messages.count(), messages.select(
                "msg_key", "msg_value"
            )
            print(f"Batch {batch.number}: {count} messages", flush=True)
            if self.preview_rows is not None:
                return key_values.show(self.preview_rows, truncate=False)
            if count > MESSAGES_PER_PIECE:
                key_values = key_values.repartition(ceil(count / MESSAGES_PER_PIECE))
            for key, value in key_values.toLocalIterator():
                print(key or "-", "-" if value is None else value, sep="\t", flush=True)

"""Factories that build a message source and sink from the ``source`` and ``sink`` settings."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from climalert.settings import Endpoint, Settings, SettingsError
from climalert.sources.console import ConsoleSink
from climalert.sources.folders import ExportSource, FolderTopics
from climalert.sources.kafka import KafkaTopics
from climalert.sources.tables import Batch


class Source(Protocol):
    """Reads topic records as DataFrames that conform to ``schemas.RECORD_SCHEMA``."""

    def stream(self, spark: SparkSession, *topics: str) -> DataFrame: ...

    def read(self, spark: SparkSession, *topics: str) -> DataFrame: ...


class Sink(Protocol):
    """Writes messages: rows with the string columns ``topic``, ``msg_key`` and ``msg_value``."""

    def send(self, messages: DataFrame, batch: Batch) -> None: ...


def open_source(settings: Settings) -> Source:
    """Create the configured source."""
    match settings.source:
        case Endpoint("kafka"):
            return KafkaTopics(settings.broker)
        case Endpoint("folder", str(path)):
            return FolderTopics(path, settings.stream.files_per_trigger)
        case Endpoint("export", str(path)):
            return ExportSource(path, settings.stream.files_per_trigger)
    raise SettingsError(
        "source.kind must be kafka, or folder or export with a source.path"
    )


def open_sink(settings: Settings, preview: bool = False) -> Sink:
    """Create the configured sink. Jobs that do not checkpoint progress may set ``preview``."""
    match settings.sink:
        case Endpoint("kafka"):
            return KafkaTopics(settings.broker)
        case Endpoint("folder", str(path)):
            return FolderTopics(path)
        case Endpoint("console", path):
            preview_rows = settings.stream.console_rows if preview else None
            return ConsoleSink(preview_rows, FolderTopics(path) if path else None)
    raise SettingsError("sink.kind must be kafka, console, or folder with a sink.path")

"""Parquet-backed record sources and sinks, for running without a broker."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from climalert.functions.times import from_instant
from climalert.schemas import RECORD_SCHEMA
from climalert.sources import files
from climalert.sources.tables import Batch, overwrite_partitions, read_or_empty

# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as ``<root>/name=<topic>/writer=<stream>/batch=<number>`` partitions.

    Delivery is exactly-once: each batch partition is committed atomically and never rewritten.
    """

    root: str
    files_per_trigger: int | None = None

    def stream(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream topics from their earliest record. The topics need not exist yet."""
        pattern = f"{self.root}/name={{{','.join(topics)}}}"
        return files.create_file_stream_reader(
            spark, RECORD_SCHEMA, self.files_per_trigger
        ).parquet(pattern)

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Read the topics' current records, including their ``writer`` and ``batch`` columns."""
        schema = f"{RECORD_SCHEMA}, name string, writer string, batch bigint"
        records = read_or_empty(spark, self.root, schema)
        return records.where(col("name").isin(*topics)).drop("name")

    def send(self, messages: DataFrame, batch: Batch) -> None:
        """Write each message to the topic in its ``topic`` column.

        Messages that carry their source record's partition and offset keep them for traceability.
        Otherwise, a partition and offset are assigned here.
        """
        pattern = f"{self.root}/name=*/writer={batch.writer}/batch={batch.number}"
        committed_topics = [
            path.split("/")[-3].removeprefix("name=")
            for path in files.glob_paths(messages.sparkSession, pattern)
        ]
        if "msg_offset" not in messages.columns:
            messages = self._numbered(messages)
        records = messages.where(~col("topic").isin(committed_topics)).select(
            col("msg_key").cast("binary"),
            col("msg_value").cast("binary"),
            "topic",
            "msg_partition",
            "msg_offset",
            from_instant(current_timestamp()).alias("msg_time"),
            lit(0).alias("msg_time_type"),
            col("topic").alias("name"),
        )
        records = records.withColumns(batch.columns())
        overwrite_partitions(records, self.root, "name", "writer", "batch")

    def _numbered(self, messages: DataFrame) -> DataFrame:
        """Assign each message its Spark partition ID and an offset above all earlier batches."""
        batch_count = files.count_paths(
            messages.sparkSession, f"{self.root}/name=*/writer=*/batch=*"
        )
        offset = (
            batch_count * _ROWS_PER_TASK
            + monotonically_increasing_id() % _ROWS_PER_TASK
        )
        return messages.withColumns(
            {"msg_partition": spark_partition_id(), "msg_offset": offset}
        )


@dataclass(frozen=True)
class ExportSource:
    """Reads one job's input records from a Parquet file or folder, without filtering by topic."""

    path: str
    files_per_trigger: int | None = None

    def stream(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream the export, picking up new files as they are added."""
        # The file stream source accepts a single file only if its path is a glob pattern.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        pattern = f"{parent}{slash}{{{name}}}"
        return files.create_file_stream_reader(
            spark, RECORD_SCHEMA, self.files_per_trigger
        ).parquet(pattern)

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Read all exported records."""
        return (
            spark.read.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

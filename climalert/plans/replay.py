"""Replay a snapshot through the production jobs, isolated from live topics, tables and state."""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from climalert.analytics.logs import get_latest_date_start
from climalert.settings import Endpoint, Settings, Stream
from climalert.sources import files, snapshot
from climalert.sources.event_files import write_event_files
from climalert.sources.folders import FolderTopics
from climalert.sources.rule_file import write_rule_file

_INPUT_BYTES_PER_STATE_PARTITION = 32 * 2**20


class Replay:
    """Provides ``settings`` that make jobs read one snapshot table and write to a scratch folder.

    By default, jobs read the table in place as a single delivery.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._table = table
        self._folder = files.make_scratch_folder(spark, "replay")
        source_path = snapshot.table_path(data_dir, table)
        self.settings = Settings(
            source=Endpoint("export", source_path),
            sink=Endpoint("folder", f"{self._folder}/topics"),
            stream=Stream(
                drain=True, state_partitions=_num_state_partitions(spark, source_path)
            ),
            reading_log=snapshot.table_path(data_dir, "sensor_readings"),
            proposed_rule_file=f"{self._folder}/proposed_rules.csv",
            table_root=f"{self._folder}/tables",
            checkpoint_root=f"{self._folder}/checkpoints",
            print_to_transcript=True,
        )

    def rows(self) -> DataFrame:
        """Read the snapshot table being replayed."""
        return snapshot.read_table(self._spark, self._data_dir, self._table)

    def put_rules_in_force(self, table: str = "alert_rules") -> None:
        """Export a rule table to CSV and configure subsequent job runs to load it."""
        path = f"{self._folder}/{table}.csv"
        write_rule_file(snapshot.read_table(self._spark, self._data_dir, table), path)
        self.settings = replace(self.settings, rule_file=path)

    def restore_event_files(self) -> None:
        """Write the table's lines as event files and configure jobs to read them."""
        folder = f"{self._folder}/event_files"
        write_event_files(self.rows(), folder)
        self.settings = replace(self.settings, event_folder=folder)

    def deliver(self, records_df: DataFrame) -> None:
        """Append records to the input folder, which replaces the snapshot table as the source."""
        input_path = f"{self._folder}/inbox"
        records_df.write.mode("append").parquet(input_path)
        self.settings = replace(self.settings, source=Endpoint("export", input_path))

    def two_deliveries(self) -> Iterator[int]:
        """Deliver the records before the latest date and yield 1, then the rest and yield 2."""
        for delivery_no, records_df in enumerate(
            _split_at_latest_date(self.rows()), start=1
        ):
            self.deliver(records_df)
            yield delivery_no

    def two_deliveries_to(self, tables_by_topic: Mapping[str, str]) -> Iterator[int]:
        """Deliver records as in ``two_deliveries``, for a job that subscribes to multiple topics.

        ``tables_by_topic`` maps topics to source tables. Each is split at its own latest date.
        """
        root = f"{self._folder}/inbox_topics"
        self.settings = replace(self.settings, source=Endpoint("folder", root))
        splits = [
            _split_at_latest_date(
                snapshot.read_table(self._spark, self._data_dir, table)
            )
            for table in tables_by_topic.values()
        ]
        for delivery_no, delivery_dfs in enumerate(zip(*splits), start=1):
            for topic, records_df in zip(tables_by_topic, delivery_dfs):
                records_df.write.mode("append").parquet(f"{root}/name={topic}")
            yield delivery_no

    def published(self, *topics: str) -> DataFrame:
        """Read the records published to the given topics, each with its ``batch`` ID."""
        return FolderTopics(self.settings.sink.path).read(self._spark, *topics)


def _split_at_latest_date(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_latest_date = col("msg_time") >= get_latest_date_start(records_df, "msg_time")
    return records_df.where(~is_latest_date), records_df.where(is_latest_date)


def _num_state_partitions(spark: SparkSession, source_path: str) -> int:
    """Choose the number of state partitions from the input size.

    Each state partition writes files on every trigger, so small inputs get one per core.
    """
    needed = ceil(
        files.size_in_bytes(spark, source_path) / _INPUT_BYTES_PER_STATE_PARTITION
    )
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, min(needed, configured))

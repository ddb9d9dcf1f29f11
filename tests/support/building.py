"""Builders for small test tables, records and settings."""

import json
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from climalert import schemas
from climalert.settings import Endpoint, Settings, Stream
from climalert.sources.folders import FolderTopics

# In the tests' session time zone, the hour that begins here is skipped for daylight saving.
START = datetime(2025, 3, 9, 2, 0, 0)

RULES_CSV = """id,humidity_min,humidity_max,temperature_min,temperature_max,code,message
1,0,40,-999,-999,dry,Dry air
2,60,100,-999,-999,wet,Damp air
3,-999,-999,-300,30,cold,Cold rooms
4,-999,-999,40,300,hot,Hot rooms
"""

_ARROW_TYPES = {
    "binary": pa.binary(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after ``START``."""
    return START + timedelta(seconds=seconds)


def create_arrow_table(rows, schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a flat DDL schema."""
    fields = [column.split() for column in schema.split(",")]
    arrays = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[type_name])
        for index, (name, type_name) in enumerate(fields)
    }
    return pa.table(arrays)


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a flat DDL schema."""
    return spark.createDataFrame(create_arrow_table(list(rows), schema), schema)


def create_reading_log_df(spark: SparkSession, rows) -> DataFrame:
    """Create a reading log DataFrame from ``(sensor, seconds, temperature, humidity)`` tuples."""
    timestamped_rows = [
        (row[0], None if row[1] is None else at(row[1]), *row[2:]) for row in rows
    ]
    return create_df(spark, timestamped_rows, schemas.LOGGED_READING_SCHEMA)


def encode_reading(seconds: int, temperature=35, humidity=50, sensor=1) -> bytes:
    """Serialize a sensor reading as a JSON message value."""
    fields = {
        "sensor_id": sensor,
        "timestamp": at(seconds).isoformat(" ", "seconds"),
        "temperature": temperature,
        "humidity": humidity,
    }
    return json.dumps(fields).encode()


def make_record(
    value, offset=0, sent=0.0, key=None, topic="sensor_feed", partition=0
) -> tuple:
    """Build a broker record timestamped ``sent`` seconds after ``START``."""
    value = value.encode() if isinstance(value, str) else value
    return key, value, topic, partition, offset, at(sent), 0


def create_records_df(spark: SparkSession, values) -> DataFrame:
    """Create a DataFrame of broker records from message values, with offsets starting at 0."""
    return create_df(
        spark,
        [make_record(value, offset) for offset, value in enumerate(values)],
        schemas.RECORD_SCHEMA,
    )


class JobHarness:
    """Directories and settings for running jobs, with a source directory for test records."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self._offset = 0
        (folder / "inbox").mkdir()
        (folder / "events").mkdir()
        (folder / "rules.csv").write_text(RULES_CSV)
        self.settings = Settings(
            source=Endpoint("export", str(folder / "inbox")),
            sink=Endpoint("folder", str(folder / "topics")),
            stream=Stream(drain=True, state_partitions=2),
            rule_file=str(folder / "rules.csv"),
            reading_log=str(folder / "log.parquet"),
            event_folder=str(folder / "events"),
            table_root=str(folder / "tables"),
            checkpoint_root=str(folder / "checkpoints"),
        )

    def deliver(self, *items) -> None:
        """Write records or raw values as one source file. Offsets continue from the last call."""
        rows = []
        for item in items:
            row = (
                item
                if isinstance(item, tuple)
                else make_record(item, sent=self._offset)
            )
            rows.append((*row[:4], self._offset, *row[5:]))
            self._offset += 1
        self.deliver_unchanged(rows)

    def deliver_unchanged(self, records) -> None:
        """Write records as one source file, atomically so that a running job can safely read it."""
        file_name = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            create_arrow_table(records, schemas.RECORD_SCHEMA), self.folder / file_name
        )
        (self.folder / file_name).rename(self.folder / "inbox" / file_name)

    def write_log(self, rows) -> None:
        """Overwrite the reading log with ``(sensor, seconds, temperature, humidity)`` tuples."""
        pq.write_table(
            create_reading_log_df(self.spark, rows).toArrow(), self.settings.reading_log
        )

    def run(self, job, **kwargs):
        """Run a job until it has processed all available input."""
        return job(self.spark, self.settings, **kwargs)

    def forget_last_commit(self, stream_name: str) -> None:
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = self.folder / "checkpoints" / stream_name / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def published(self, *topics: str) -> DataFrame:
        """Read the records that jobs have published to the given topics."""
        return FolderTopics(self.settings.sink.path).read(self.spark, *topics)

    def stored(self, table) -> DataFrame:
        """Read the rows that jobs have written to the given table."""
        return table.at(self.settings).read(self.spark)

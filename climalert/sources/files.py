"""Helpers built on the Hadoop FileSystem API, so paths may use any scheme that Spark supports."""

import os
import tempfile
import uuid
from contextlib import closing
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from climalert.session import session_options
from climalert.settings import SettingsError

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"

# Shuffle files are never read again once the table is written, so they can be cleaned up.
SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_trigger: int | None
) -> DataStreamReader:
    """Create a recursive stream reader that picks up every file, regardless of modification time.

    By default Spark would silently skip a restored file that is a week older than the newest file.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_trigger)
        if files_per_trigger
        else reader
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing paths that match a glob pattern."""
    fs, path = _resolve_filesystem(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def count_paths(spark: SparkSession, pattern: str) -> int:
    """Count the existing paths that match a glob pattern."""
    fs, path = _resolve_filesystem(spark, pattern)
    return len(fs.globStatus(path) or [])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _resolve_filesystem(spark, location)
    return fs.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, path = _resolve_filesystem(spark, location)
    return fs.getContentSummary(path).getLength()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file. A path without a scheme is tried on the local filesystem first."""
    if os.path.isfile(location):
        return Path(location).read_bytes()
    fs, path = _resolve_filesystem(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve_filesystem(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified path."""
    fs, path = _resolve_filesystem(spark, location)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def is_local_filesystem(spark: SparkSession, location: str) -> bool:
    """Return whether a path is on the local filesystem rather than HDFS or an object store."""
    fs, _ = _resolve_filesystem(spark, location)
    return fs.getUri().getScheme() == "file"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that all executors can access.

    It is configured by ``spark.checkpoint.dir``, which may be left unset only in local mode. In
    that case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_OPTION, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise SettingsError(
            f"set {SHARED_FOLDER_OPTION} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="climalert-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    location = (
        f"{get_shared_folder(spark).rstrip('/')}/climalert-{purpose}-{uuid.uuid4().hex}"
    )
    fs, path = _resolve_filesystem(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


class Workspace:
    """Manages the intermediate tables of one computation, stored in the shared folder.

    The tables survive executor loss. They are deleted when the ``with`` block exits, so use
    ``materialize`` for results that are needed afterwards. A workspace only ever deletes folders
    that it created.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: set[str] = set()
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Delete all remaining folders owned by this workspace."""
        for folder in list(self._folders):
            self.release_folder(folder)

    def new_folder(self, prefix: str) -> str:
        """Create a folder whose path is ``prefix`` plus a random suffix."""
        folder = make_folder(self._spark, f"{prefix}-{uuid.uuid4().hex}")
        self._folders.add(folder)
        return folder

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet to truncate its lineage."""
        folder = make_scratch_folder(self._spark, "rows")
        self._folders.add(folder)
        with session_options(self._spark, SHUFFLE_CLEANUP_OPTIONS):
            df.write.mode("append").parquet(folder, compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(folder)
        self._tables[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store`` without waiting for the workspace to close."""
        for table in tables:
            self.release_folder(self._tables.pop(table))

    def release_folder(self, folder: str) -> None:
        """Delete a folder if this workspace created it; otherwise do nothing."""
        if folder in self._folders:
            self._folders.remove(folder)
            fs, path = _resolve_filesystem(self._spark, folder)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to truncate its lineage, keeping it until the application exits."""
    return Workspace(df.sparkSession).store(df)


def _resolve_filesystem(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path

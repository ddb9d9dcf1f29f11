"""An incremental index of line hashes, stored as sorted runs with tiered compaction.

A run is a Parquet table, bucketed and sorted by hash, that stores each line's document count and
maximum document id for a range of batches. All runs use the same bucketing, so Spark can
merge-join a new batch against each run in turn without shuffling or sorting the runs.
"""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from climalert.session import session_options
from climalert.sources.files import SHUFFLE_CLEANUP_OPTIONS, Workspace, glob_paths

_RUN_PATH = re.compile(
    r"(.*/level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-[0-9a-f]+)/_SUCCESS"
)
_ENTRY_SCHEMA = "hash binary, documents bigint, keeper bigint"

# Lets the planner rely on the sort order within each bucket file.
SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SortedRun(NamedTuple):
    """Metadata for a committed run, parsed from its folder name."""

    folder: str
    level: int
    first_batch: int
    last_batch: int
    buckets: int


class LineRunStore:
    """Manages the runs under ``folder``. Assumes a single writer and a fixed ``min_documents``.

    When a level reaches ``fan_in`` runs, they are compacted into one run at the next level. A run
    is active only if it is committed and not superseded by a compacted run, so a job can fail at
    any point and resume later. Superseded runs are deleted if this instance wrote them; those from
    earlier jobs are ignored. ``buckets`` applies only to a new folder and defaults to the number
    of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int,
        fan_in: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("a merge needs at least two runs")
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._min_documents = min_documents
        self._fan_in = fan_in
        self._written = Workspace(spark)
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._buckets = next((run.buckets for run in self.runs()), requested_buckets)

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first. Together they cover each batch exactly once."""
        paths = glob_paths(self._spark, f"{self._folder}/level*/_SUCCESS")
        matches = filter(None, map(_RUN_PATH.fullmatch, paths))
        committed_runs = (
            SortedRun(match[1], *map(int, match.groups()[1:])) for match in matches
        )
        active_runs: list[SortedRun] = []
        for run in sorted(
            committed_runs, key=lambda run: (run.first_batch, -run.last_batch)
        ):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, counts: DataFrame) -> None:
        """Write a batch's ``hash, documents, keeper`` as a new run and compact any full levels.

        Batch ids must increase; an id at or below the latest is a replay and adds no data.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last_batch:
            self._write(self.news(counts), 0, batch_id, batch_id)
        while level_runs := self._full_level():
            merged = self._merged(level_runs)
            self._write(
                merged,
                level_runs[0].level + 1,
                level_runs[0].first_batch,
                level_runs[-1].last_batch,
            )
            for run in level_runs:
                self._written.release_folder(run.folder)

    def news(self, counts: DataFrame) -> DataFrame:
        """Drop entries that cannot affect results, using a sort-merge anti join against each run.

        These are lines already known to be repeated, whose ``keeper`` is at most the stored one.
        """
        updates = counts.repartition(self._buckets, "hash")
        for run in self.runs():
            duplicates = self._read(run).where(col("documents") >= self._min_documents)
            duplicates = duplicates.select(
                col("hash").alias("known"), col("keeper").alias("holder")
            )
            is_redundant = (col("hash") == col("known")) & (
                col("keeper") <= col("holder")
            )
            updates = updates.join(duplicates.hint("merge"), is_redundant, "left_anti")
        return updates

    def repeated(self, hashes: DataFrame) -> DataFrame:
        """Return ``hash, keeper`` for input hashes seen in at least ``min_documents`` documents."""
        totals = hashes.select("hash").distinct().repartition(self._buckets, "hash")
        totals = totals.withColumns(
            {"documents": lit(0), "keeper": lit(None).cast("long")}
        )
        for run in self.runs():
            entries = self._read(run).toDF("hash", "more", "holder").hint("merge")
            totals = totals.join(entries, "hash", "left").select(
                "hash",
                (col("documents") + zeroifnull("more")).alias("documents"),
                greatest("keeper", "holder").alias("keeper"),
            )
        return totals.where(col("documents") >= self._min_documents).drop("documents")

    def discard(self) -> None:
        """Delete the runs written by this instance."""
        self._written.close()

    def _full_level(self) -> list[SortedRun]:
        latest_runs = self.runs()[-self._fan_in :]
        return (
            latest_runs
            if [run.level for run in latest_runs]
            == [latest_runs[0].level] * self._fan_in
            else []
        )

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        # Read without bucketing: Spark 4.1 plans a union of bucketed scans as hash-partitioned
        # but does not execute it that way, which would leave equal hashes unmerged.
        entries = self._spark.read.schema(_ENTRY_SCHEMA).parquet(
            *[run.folder for run in runs]
        )
        entries = entries.repartition(self._buckets, "hash")
        return entries.groupBy("hash").agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
        )

    def _write(
        self, entries: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        run_name = (
            f"level{level}-batches{first_batch}to{last_batch}-buckets{self._buckets}"
        )
        folder = self._written.new_folder(f"{self._folder}/{run_name}")
        table = _generate_table_name()
        writer = entries.write.bucketBy(self._buckets, "hash").sortBy("hash")
        with session_options(self._spark, SORTED_SCAN_CONF | SHUFFLE_CLEANUP_OPTIONS):
            writer.saveAsTable(table, format="parquet", path=folder)
        self._spark.sql(f"DROP TABLE {table}")

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run via a short-lived table, as Spark only gets bucketing from the catalog."""
        table = _generate_table_name()
        location = run.folder.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def _generate_table_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"

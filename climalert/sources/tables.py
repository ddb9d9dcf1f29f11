"""Partitioned Parquet tables with idempotent writes.

Every write is a dynamic partition overwrite: Spark stages the new files and, once all tasks have
succeeded, replaces only the partitions that received rows. Concurrent writers are not supported.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, inline, lit, max_by
from pyspark.sql.types import StructType

from climalert.session import cached
from climalert.settings import Settings
from climalert.sources import files


@dataclass(frozen=True)
class Batch:
    """Identifies one write. A micro-batch replayed after a failure keeps the same identifier."""

    writer: str
    number: int

    @classmethod
    def single(cls) -> Self:
        """Create a unique identifier for a non-streaming write."""
        return cls(str(uuid.uuid4()), 0)

    def columns(self) -> dict[str, Column]:
        """Return the partition columns that isolate this write's rows from other writes."""
        return {"writer": lit(self.writer), "batch": lit(self.number).cast("bigint")}


@dataclass(frozen=True)
class _ParquetTable(ABC):
    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    root: str | None = None

    def under(self, root: str) -> Self:
        """Return a copy of this table definition located at ``<root>/<name>``."""
        return replace(self, root=root)

    def at(self, settings: Settings) -> Self:
        """Return a copy of this table definition located under the configured ``table_root``."""
        return self.under(settings.path("table_root"))

    @property
    def path(self) -> str:
        if self.root is None:
            raise ValueError(f"table {self.name} has not been given a folder")
        return f"{self.root.rstrip('/')}/{self.name}"

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current contents."""

    def load(self, spark: SparkSession, settings: Settings) -> DataFrame:
        """Read this table from the ``table_root`` configured in ``settings``."""
        return self.at(settings).read(spark)


@dataclass(frozen=True)
class PartitionedTable(_ParquetTable):
    """A table that is updated by overwriting whole partitions.

    ``never_null`` names a column that is non-null in every data row; ``replace_where`` requires it.
    Rows are rebalanced into evenly sized files, unless ``clustered`` indicates that each task
    already writes to only a few partitions.
    """

    never_null: str | None = None
    clustered: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stored rows, or return an empty DataFrame before the first write."""
        df = read_or_empty(spark, self.path, self.schema)
        if lost_partitions := self._lost_partitions(spark):
            df = df.union(
                read_partitions(spark, self._staged.path, lost_partitions, self.schema)
            )
        return df.where(col(self.never_null).isNotNull()) if self.never_null else df

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
        rows = _conform_to_schema(rows, self.schema)
        if not self.clustered:
            rows = rows.hint("rebalance", *self.partition_by)
        overwrite_partitions(rows, self.path, *self.partition_by)

    def replace_where(self, rows: DataFrame, scope: Column) -> None:
        """Overwrite all partitions matching the ``scope`` predicate with ``rows``.

        Spark overwrites only partitions that receive a row, so a partition that must be emptied
        gets a single placeholder row of nulls, which ``read`` filters out.
        """
        if not self.never_null:
            raise ValueError(
                f"table {self.name} has no column by which to tell empty partitions"
            )
        spark = rows.sparkSession
        if not files.exists(spark, self.path):
            return self.replace_partitions(rows)
        with cached(rows):
            existing_partitions = (
                self.read(spark).where(scope).select(*self.partition_by).distinct()
            )
            placeholders = existing_partitions.subtract(
                rows.select(*self.partition_by).distinct()
            )
            self.replace_partitions(
                rows.unionByName(placeholders, allowMissingColumns=True)
            )

    def upsert(
        self, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``changes``, at most one row per key, into the affected partitions.

        ``merge`` receives the union of those partitions' rows and the changes, and returns one row
        per key. Other partitions are neither read nor written. Merged partitions are fully written
        to a staging table first, so a crash during the overwrite causes no data loss.
        """
        spark = changes.sparkSession
        if not files.exists(spark, self.path):
            return self.replace_partitions(changes)
        (partition_col,), staging_table = self.partition_by, self._staged
        self._restore_lost_partitions(spark)
        with cached(_conform_to_schema(changes, self.schema)) as changes:
            is_affected = col(partition_col).isin(
                changes.agg(collect_set(partition_col)).first()[0]
            )
            staging_table.replace_partitions(
                merge(self.read(spark).where(is_affected).unionByName(changes))
            )
        overwrite_partitions(
            staging_table.read(spark).where(is_affected), self.path, partition_col
        )

    def thin_out(
        self, spark: SparkSession, scope: Column, keep: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Delete rows from the partitions matching ``scope`` and return the deleted row count.

        ``keep`` receives the whole table and returns the in-scope rows to retain. As in ``upsert``,
        these are staged first. Only partitions with deleted rows are then overwritten.
        """
        if not self.never_null:
            raise ValueError(
                f"table {self.name} has no column by which to tell empty partitions"
            )
        (partition_col,), staging_table = self.partition_by, self._staged
        self._restore_lost_partitions(spark)
        existing_df = self.read(spark)
        in_scope_df = read_or_empty(spark, self.path, self.schema).where(scope)
        placeholders = in_scope_df.select(partition_col).distinct()
        staging_table.replace_partitions(
            keep(existing_df).unionByName(placeholders, allowMissingColumns=True)
        )
        partition_value = col(partition_col).cast("string")
        before_df = existing_df.where(scope).select(
            partition_value.alias("name"), lit(1).alias("loss")
        )
        after_df = (
            staging_table.read(spark).where(scope).select(partition_value, lit(-1))
        )
        count_diffs = (
            before_df.union(after_df).groupBy("name").agg(F.sum("loss").alias("loss"))
        )
        deleted_counts = dict(count_diffs.where(col("loss") > 0).collect())
        if deleted_counts:
            retained_df = read_or_empty(spark, staging_table.path, self.schema).where(
                partition_value.isin(*deleted_counts)
            )
            overwrite_partitions(retained_df, self.path, partition_col)
        return sum(deleted_counts.values())

    @property
    def _staged(self) -> Self:
        return replace(self, name=f"{self.name}.staged")

    def _restore_lost_partitions(self, spark: SparkSession) -> None:
        if lost_partitions := self._lost_partitions(spark):
            self.replace_partitions(
                read_partitions(spark, self._staged.path, lost_partitions, self.schema)
            )

    def _lost_partitions(self, spark: SparkSession) -> set[str]:
        """Return the partition folders that an interrupted overwrite deleted but never replaced."""
        staged_partitions = set(_list_folder_names(spark, f"{self._staged.path}/*=*"))
        return staged_partitions and staged_partitions - set(
            _list_folder_names(spark, f"{self.path}/*=*")
        )


@dataclass(frozen=True)
class AppendOnlyTable(_ParquetTable):
    """An append-only table. Each batch has its own partition, so replays create no duplicates."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stored rows, including their ``writer`` and ``batch`` columns."""
        return read_or_empty(
            spark, self.path, f"{self.schema}, writer string, batch bigint"
        )

    def read_only(self, spark: SparkSession, values: Iterable[int]) -> DataFrame:
        """Like ``read``, but list and scan only the given values of the first partition column."""
        folders = [f"{self.partition_by[0]}={value}" for value in values]
        schema = f"{self.schema}, writer string, batch bigint"
        return read_partitions(spark, self.path, folders, schema)

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append the rows of one batch."""
        rows = _conform_to_schema(rows, self.schema).withColumns(batch.columns())
        overwrite_partitions(rows, self.path, *self.partition_by, "writer", "batch")


@dataclass(frozen=True)
class ChangelogTable(_ParquetTable):
    """A merge-on-read table for keyed results too large to rewrite. Batches append row versions.

    Write cost is proportional to the changes. Writes are ordered by a sequence number (``place``)
    within a generation (``era``), independent of any clock. The first write of a generation
    compacts the log to the latest version per key, after which earlier generations are not read.
    """

    key: tuple[str, ...] = ()
    writes_per_era: int = 100

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest version of each key."""
        generation, _ = self._current_era(spark)
        return self._newest(self._versions().read_only(spark, [generation]))

    def read_before(self, spark: SparkSession, batch: Batch) -> DataFrame:
        """Read the latest version of each key written before ``batch``, even on a replay."""
        generation, seq_by_batch = self._current_era(spark)
        seq_num = seq_by_batch.get(batch, len(seq_by_batch))
        if generation and not seq_num:
            return self._newest(self._versions().read_only(spark, [generation - 1]))
        return self._newest(
            self._versions()
            .read_only(spark, [generation])
            .where(col("place") < seq_num)
        )

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append new versions, at most one per key. A replayed batch reuses its sequence number."""
        spark = rows.sparkSession
        versions_table = self._versions()
        generation, seq_by_batch = self._current_era(spark)
        seq_num = seq_by_batch.get(batch, len(seq_by_batch))
        if seq_num >= self.writes_per_era:
            generation, seq_num = generation + 1, 0
        if generation and not seq_num:
            incoming_df = _conform_to_schema(rows, self.schema).withColumn(
                "place", lit(self.writes_per_era)
            )
            previous_df = versions_table.read_only(spark, [generation - 1]).select(
                *incoming_df.columns
            )
            rows = self._newest(previous_df.union(incoming_df))
        versions_table.append(
            rows.withColumns({"era": lit(generation), "place": lit(seq_num)}), batch
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        latest_exprs = [
            max_by(name, "place").alias(name)
            for name in columns
            if name not in self.key
        ]
        return versions.groupBy(*self.key).agg(*latest_exprs).select(*columns)

    def _current_era(self, spark: SparkSession) -> tuple[int, dict[Batch, int]]:
        """Return the latest non-empty generation and the sequence number of each batch in it."""
        generations = (
            int(name.partition("=")[2])
            for name in _list_folder_names(spark, f"{self.path}/era=*")
        )
        for generation in sorted(generations, reverse=True):
            paths = files.glob_paths(
                spark, f"{self.path}/era={generation}/place=*/writer=*/batch=*"
            )
            writes = [
                [part.partition("=")[2] for part in path.split("/")[-3:]]
                for path in paths
            ]
            if writes:
                return generation, {
                    Batch(writer, int(batch_id)): int(seq_num)
                    for seq_num, writer, batch_id in writes
                }
        return 0, {}

    def _versions(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.name, f"{self.schema}, era int, place int", ("era", "place"), self.root
        )


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``rows`` with dynamic partition overwrite, leaving other partitions unchanged."""
    if not partition_by:
        raise ValueError(
            "without partition columns, a write would replace the whole folder"
        )
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet in schema column order, or return an empty DataFrame if the path is missing."""
    fields = StructType.fromDDL(schema)
    if files.exists(spark, path):
        return spark.read.schema(fields).parquet(path).select(*fields.names)
    return _empty_dataframe(spark, fields)


def read_partitions(
    spark: SparkSession, path: str, names: Iterable[str], schema: str
) -> DataFrame:
    """Read the named partition folders under ``path``, skipping any that do not exist."""
    fields = StructType.fromDDL(schema)
    folders = [
        f"{path}/{name}" for name in names if files.exists(spark, f"{path}/{name}")
    ]
    if not folders:
        return _empty_dataframe(spark, fields)
    reader = spark.read.schema(fields).option("basePath", path)
    return reader.parquet(*folders).select(*fields.names)


def _empty_dataframe(spark: SparkSession, fields: StructType) -> DataFrame:
    return spark.range(1).select(inline(array(lit(None).cast(fields)))).limit(0)


def _list_folder_names(spark: SparkSession, pattern: str) -> list[str]:
    return [path.rpartition("/")[2] for path in files.glob_paths(spark, pattern)]


def _conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    return rows.to(StructType.fromDDL(schema))

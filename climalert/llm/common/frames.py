"""DataFrame helpers for text digests, row keys, temporary columns and size-bounded blocks."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    sha2,
    shiftleft,
    spark_partition_id,
    substring,
    unhex,
)

from climalert.llm.common.ragged import sizes_to_offsets
from climalert.llm.common.tasks import distribute_package, text_or_empty


def private_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, treating null as an empty string."""
    return unhex(substring(sha2(text_or_empty(text), 256), 1, 32))


def row_key(digest: Column | str) -> Column:
    """Build a composite key from the text digest and ``doc_id``, which may be null or duplicated."""
    return concat(
        digest, coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    )


def filter_by_udf(df: DataFrame, predicate: Column) -> DataFrame:
    """Filter by a predicate that contains a Python UDF, leaving the schema unchanged."""
    predicate_col = private_name("verdict")
    return (
        df.withColumn(predicate_col, predicate)
        .where(col(predicate_col))
        .drop(predicate_col)
    )


def with_blocks(df: DataFrame, target_weight: int) -> DataFrame:
    """Add a ``block`` ID that splits each partition by ``weight`` into about ``target_weight`` each.

    The IDs depend on row order, so materialise the result before reusing it.
    """
    distribute_package(df.sparkSession)
    df = df.withColumn("block", shiftleft(spark_partition_id().cast("long"), 32))

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_weight = 0
        for batch in batches:
            offsets = total_weight + sizes_to_offsets(batch["weight"].to_numpy())
            block_ids = batch["block"].to_numpy() + offsets[:-1] // target_weight
            total_weight = offsets[-1]
            yield batch.drop_columns("block").append_column(
                "block", pa.array(block_ids)
            )

    return df.mapInArrow(assign_blocks, df.schema)

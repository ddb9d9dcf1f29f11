"""Equi-joins against a lookup table that is usually, but not always, small enough to broadcast."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)

from climalert.sources.files import materialize

BROADCAST_ROWS = 500_000
STREAM_SALTS = 32

# Hash buckets per task used to count keys. More buckets mean fewer non-skewed keys get salted
# just because they collide with a hot key.
CELLS_PER_TASK = 64


@dataclass(frozen=True)
class Lookup:
    """A lookup table. ``small`` is true if a size check found it safe to broadcast."""

    rows: DataFrame
    small: bool

    @classmethod
    def measured(cls, rows: DataFrame) -> Self:
        """Materialize and count narrow, fixed-width rows to decide whether to broadcast them."""
        rows = materialize(rows)
        return cls(rows, is_broadcastable(rows.count()))

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``rows`` (the left side) to the lookup on ``keys`` and an optional extra condition.

        A small lookup is broadcast. A large one uses a sort-merge join, salting only the keys
        detected as hot in ``rows``. The salt is a hash of the row, so partitioning is
        deterministic across task retries.
        """
        if self.small:
            lookup = broadcast(self.rows)
        else:
            salt_count = required_salt_count(rows, keys)
            rows = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), salt_count))
            salt_values = explode(sequence(lit(0).cast("bigint"), salt_count - 1))
            lookup = self.rows.withColumn("_salt", salt_values).hint("merge")
            keys = [*keys, "_salt"]
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
        if condition is not None:
            join_conditions.append(condition)
        joined = rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how)
        return joined.drop("_salt", *key_aliases.values())


def is_broadcastable(row_count: int) -> bool:
    """Return whether ``row_count`` narrow, fixed-width rows fit within the broadcast threshold."""
    return row_count <= BROADCAST_ROWS


def required_salt_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts each key needs so that no task exceeds its share of ``rows``.

    The count is 1 except for hot keys, which cannot outnumber the tasks. Skew cannot be measured
    on a streaming DataFrame, so each of its keys gets ``STREAM_SALTS``.
    """
    if rows.isStreaming:
        return lit(STREAM_SALTS)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Hash keys as strings so both join sides agree even if their integer widths differ.
    bucket = pmod(
        F.hash(*[col(key).cast("string") for key in keys]), tasks * CELLS_PER_TASK
    )
    bucket_counts = rows.groupBy(bucket.alias("cell")).count()
    bucket_stats = bucket_counts.agg(
        collect_list(struct("cell", "count")).alias("cells"),
        (F.sum("count") / tasks).alias("share"),
    )
    hot_buckets_expr = F.filter("cells", lambda entry: entry["count"] > col("share"))
    hot_buckets, rows_per_task = bucket_stats.select(hot_buckets_expr, "share").first()
    if not hot_buckets:
        return lit(1)
    entries = [
        lit(value)
        for bucket_id, count in hot_buckets
        for value in (bucket_id, math.ceil(2 * count / rows_per_task))
    ]
    return coalesce(try_element_at(create_map(*entries), bucket), lit(1))

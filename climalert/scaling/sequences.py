"""Skew-resistant operators over each key's ordered rows.

A window partitioned only by sensor sorts all rows of the hottest sensor in a single task. These
operators split the ordering column ``axis``, an integer such as microseconds or offsets, into
blocks. They evaluate windows per key and block, and exchange only minimal boundary data between
blocks. Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from climalert.functions.numbers import floor_to
from climalert.functions.times import MINUTE

TIME_BLOCK_SIZE = 10 * MINUTE
OFFSET_BLOCK_SIZE = 2**16

# Aggregating or sorting this many narrow rows takes less than 100 MB.
ROWS_PER_TASK = 500_000

# Counting per hash bucket keeps the number of counts bounded regardless of key cardinality.
_NUM_HASH_BUCKETS = 2**16

# Hash partitioning still balances keys that hold up to this fraction of a task's rows.
_HOT_KEY_SHARE = 0.1

Aggregate = Callable[[str], Column]


def assign_overlapping_blocks(
    rows: DataFrame, axis: str, size: int, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign rows to overlapping blocks, for window functions with a bounded range on ``axis``.

    Adds ``block`` (the block's start) and ``own``. Rows near a boundary are replicated into the
    adjacent block with ``own`` set to false. Evaluate the window per block, then filter on ``own``.
    """
    position = col(axis)
    first = floor_to(position - look_ahead, size)
    last = floor_to(position + look_back, size)
    blocks = explode(sequence(first, last, lit(size).cast("bigint")))
    return rows.withColumn("block", blocks).withColumn(
        "own", col("block") == floor_to(position, size)
    )


def estimate_task_count(rows: DataFrame, row_count: int | None = None) -> int:
    """Estimate one task per ``ROWS_PER_TASK`` rows, with a minimum of one per core.

    Triggers a count of ``rows`` unless ``row_count`` is provided.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        cores, ceil((rows.count() if row_count is None else row_count) / ROWS_PER_TASK)
    )


def detect_key_skew(rows: DataFrame, *keys: Column | str) -> tuple[int, Column]:
    """Return the row count and a predicate that matches hot keys, computed in a single pass.

    The predicate also matches non-skewed keys that share a hash bucket with a hot key.
    """
    bucket = pmod(xxhash64(*keys), _NUM_HASH_BUCKETS)
    threshold = _HOT_KEY_SHARE * ROWS_PER_TASK
    counts = rows.groupBy(bucket.alias("cell")).count()
    over_threshold = when(col("count") > threshold, struct("cell", "count"))
    total, large_buckets = counts.agg(
        zeroifnull(F.sum("count")), collect_list(over_threshold)
    ).first()
    mean_count = total / _NUM_HASH_BUCKETS
    return total, bucket.isin(
        [
            bucket_id
            for bucket_id, count in large_buckets
            if count - mean_count > threshold
        ]
    )


def partial_aggregate(
    rows: DataFrame, keys: Sequence[str], summaries: Mapping[str, Column], tasks: int
) -> DataFrame:
    """Compute the partial aggregates in ``summaries``, with one row per key and input partition.

    A plain ``groupBy`` starts aggregating in the scan stage, which must hold nearly a whole file
    split if keys rarely repeat. Instead, rows are first repartitioned into ``tasks`` partitions by
    key and source partition, so a hot key stays as widely distributed as it was in the input.
    """
    partition_cols = [*keys, "_source"]
    return (
        rows.withColumn("_source", spark_partition_id())
        .repartition(tasks, *partition_cols)
        .groupBy(*partition_cols)
        .agg(*[agg_expr.alias(name) for name, agg_expr in summaries.items()])
        .drop("_source")
    )


def aggregate_into_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    axis: str,
    size: int,
    summaries: Mapping[str, Column],
    merge_fn: Aggregate,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Aggregate ``summaries`` per key and ``axis`` value, and assign them to overlapping blocks.

    See ``assign_overlapping_blocks`` for the block columns. ``merge_fn`` combines partial
    aggregates: ``F.sum`` for sums and counts, ``F.max`` for maxima. The task count scales with the
    input to keep task size bounded, and a subsequent window per key and block needs no further
    shuffle. Triggers a count of ``rows``.
    """
    tasks = estimate_task_count(rows)
    partials = partial_aggregate(rows, [*keys, axis], summaries, tasks)
    return (
        assign_overlapping_blocks(partials, axis, size, look_back, look_ahead)
        .repartition(tasks, *keys, "block")
        .groupBy(*keys, "block", axis, "own")
        .agg(*[merge_fn(name).alias(name) for name in summaries])
    )


def with_running_max(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    axis: str,
    size: int,
    inclusive: bool = False,
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows of the same key, ordered by ``axis``.

    With ``inclusive``, rows with an equal ``axis`` value are included. Pass a struct whose first
    field is ``axis`` to get the latest value, as in an as-of join. ``rows`` is read twice.
    """
    return _with_running_aggregate(
        rows, name, value, keys, col(axis), size, inclusive, F.max, greatest
    )


def with_following_min(
    rows: DataFrame, name: str, value: Column, keys: Sequence[str], axis: str, size: int
) -> DataFrame:
    """Add the minimum ``value`` over all rows of the same key with a greater ``axis`` value."""
    return _with_running_aggregate(
        rows, name, value, keys, -col(axis), size, False, F.min, least
    )


def with_preceding_sum(
    rows: DataFrame, name: str, value: Column, keys: Sequence[str], axis: str, size: int
) -> DataFrame:
    """Add the sum of ``value`` over the key's rows with a smaller ``axis`` value, or 0 if none."""

    def add(left: str, right: str) -> Column:
        return zeroifnull(left) + zeroifnull(right)

    return _with_running_aggregate(
        rows, name, value, keys, col(axis), size, False, F.sum, add
    )


def _with_running_aggregate(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    place: Column,
    size: int,
    inclusive: bool,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[str, str], Column],
) -> DataFrame:
    rows = rows.withColumn("_block", floor_to(place, size))
    block_window = Window.partitionBy(*keys, "_block").orderBy(place)
    block_window = block_window.rangeBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    prefix_window = Window.partitionBy(*keys).orderBy("_block")
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = (
        rows.groupBy(*keys, "_block")
        .agg(agg_fn(value).alias("_carried"))
        .withColumn("_carried", agg_fn(col("_carried")).over(prefix_window))
    )
    return (
        rows.withColumn("_local", agg_fn(value).over(block_window))
        .join(prefix_aggregates, [*keys, "_block"])
        .withColumn(name, combine_fn("_local", "_carried"))
        .drop("_block", "_local", "_carried")
    )


def collapse_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    axis: str,
    size: int,
    max_gap: int,
    same: Sequence[str] = (),
    summaries: Mapping[str, Aggregate] | None = None,
    min_length: int = 1,
    block: str | None = None,
) -> DataFrame:
    """Collapse each key's rows into runs with ``run_first``, ``run_last`` and ``run_length``.

    This is a gaps-and-islands grouping. Rows are ordered by ``axis`` and then the ``same`` columns,
    and a run continues while the ``same`` columns are unchanged and no gap exceeds ``max_gap``.
    ``summaries`` maps columns to ``F.min``, ``F.max`` or ``F.sum``. Runs are detected per block.
    Only a block's first and last runs can cross a boundary, so only those are merged per key. If
    rows are already partitioned by key and block start, pass the block start column as ``block``
    to avoid another shuffle.
    """
    summaries = {
        "run_first": F.min,
        "run_last": F.max,
        "run_length": F.sum,
        **(summaries or {}),
    }

    def merge_runs(partial_runs: DataFrame, across_blocks: bool) -> DataFrame:
        window = Window.partitionBy(*keys, "_block").orderBy("run_first", *same)
        start = col("run_first")
        previous_end = lag("run_last").over(window)
        continues_run = start - previous_end <= max_gap
        if across_blocks:
            continues_run &= previous_end < floor_to(start, size)
        for column in same:
            continues_run &= col(column) == lag(column).over(window)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            partial_runs.withColumn("_starts", when(continues_run, 0).otherwise(1))
            .withColumn("_run", F.sum("_starts").over(running_window))
            .groupBy(*keys, "_block", "_run", *same)
            .agg(
                *[
                    merge_fn(column).alias(column)
                    for column, merge_fn in summaries.items()
                ]
            )
        )

    position = col(axis)
    block_start = col(block) if block else floor_to(position, size)
    single_row_runs = rows.withColumns(
        {
            "run_first": position,
            "run_last": position,
            "run_length": lit(1),
            "_block": block_start,
        }
    )
    last_run_id = F.max("_run").over(Window.partitionBy(*keys, "_block"))
    meets_min_length = col("run_length") >= min_length
    partial_runs = (
        merge_runs(single_row_runs, across_blocks=False)
        .withColumn("_inner", (col("_run") > 1) & (col("_run") < last_run_id))
        .where(~col("_inner") | meets_min_length)
        .withColumn("_block", when(col("_inner"), col("_block")))
    )
    return (
        merge_runs(partial_runs, across_blocks=True)
        .where(meets_min_length)
        .drop("_block", "_run")
    )

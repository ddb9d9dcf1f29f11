"""Exact medians and percentiles without sorting an entire group in a single task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, when

from climalert.functions.numbers import integer_divide
from climalert.sources.files import materialize

Rank = Callable[[Column], Column]


def percentile_rank(percent: int) -> Rank:
    """Return a function giving the ascending rank ``ceil(n * percent / 100)`` of ``n`` values."""
    return lambda size: integer_divide(size * percent + 99, 100)


def upper_median_rank(size: Column) -> Column:
    """Return the median rank, or the higher of the two middle ranks if ``size`` is even."""
    return integer_divide(size, 2) + 1


def values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    cell_width: float,
    ranks: Mapping[str, Rank],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return each group's non-null values at the given ascending ranks.

    A histogram with bins of ``cell_width`` locates each rank, and only the distinct values in those
    bins are sorted. The bin width affects performance, never the result. The output column ``size``
    is the group's non-null count. The ``totals`` columns are summed over all rows in the same
    aggregation to avoid an extra pass. Keys must not be null.
    """
    value_counts = (
        rows.groupBy(*keys, value_col)
        .agg(
            count(value_col).alias("_copies"),
            *[F.sum(name).alias(name) for name in totals]
        )
        .withColumn("_cell", coalesce(floor(col(value_col) / cell_width), lit(0)))
    )
    value_counts = materialize(value_counts)
    key_window = Window.partitionBy(*keys)
    histogram = (
        value_counts.groupBy(*keys, "_cell")
        .agg(
            F.sum("_copies").alias("_in_cell"),
            *[F.sum(name).alias(name) for name in totals]
        )
        .withColumn(
            "_below",
            F.sum("_in_cell").over(key_window.orderBy("_cell")) - col("_in_cell"),
        )
        .withColumn("size", F.sum("_in_cell").over(key_window))
        .withColumns({name: F.sum(name).over(key_window) for name in totals})
    )
    local_ranks = {
        name: rank_fn(col("size")) - col("_below") for name, rank_fn in ranks.items()
    }
    in_bin = {
        name: rank.between(1, col("_in_cell")) for name, rank in local_ranks.items()
    }
    target_bins = histogram.where(reduce(or_, in_bin.values(), col("size") == 0))
    running_count = F.sum("_copies").over(
        Window.partitionBy(*keys, "_cell").orderBy(value_col)
    )
    rank_values = [
        F.min(when(in_bin[name] & (col("_reached") >= rank), col(value_col))).alias(
            name
        )
        for name, rank in local_ranks.items()
    ]
    return (
        value_counts.drop(*totals)
        .join(target_bins, [*keys, "_cell"])
        .withColumn("_reached", running_count)
        .groupBy(*keys, "size", *totals)
        .agg(*rank_values)
    )

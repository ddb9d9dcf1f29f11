"""Groups of sensors that repeatedly start overheating in the same minute."""

from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from climalert.analytics.logs import aggregate_by_sensor_minute
from climalert.functions.measures import null_as_false, is_too_hot
from climalert.functions.times import DAY, MINUTE, seconds_interval
from climalert.scaling.components import connected_components
from climalert.scaling.sequences import assign_overlapping_blocks
from climalert.settings import Limits
from climalert.sources.files import materialize

# Sensors with at most this many onset-minute triples always use triple enumeration.
MAX_UNPRUNED_TRIPLES = comb(32, 3)

_TRIPLE_COLUMNS = ["first", "second", "third"]


def find_co_alerting_groups(
    log: DataFrame, limits: Limits = Limits(), always_listed: int = MAX_UNPRUNED_TRIPLES
) -> DataFrame:
    """Assign each sensor with an onset to its connected component of linked sensors."""
    onsets = materialize(find_onset_minutes(log, limits))
    components = connected_components(
        links(onsets, always_listed), "sensor_id", "partner"
    )
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("size")
    )
    return (
        onsets.groupBy("sensor_id")
        .agg(count("*").alias("onset_minutes"))
        .join(components.withColumnRenamed("node", "sensor_id"), "sensor_id", "left")
        .withColumn("group_id", coalesce("root", "sensor_id"))
        .join(group_sizes, "group_id", "left")
        .withColumn("group_size", coalesce("size", lit(1)))
        .select("sensor_id", "group_id", "group_size", "onset_minutes")
    )


def find_onset_minutes(log: DataFrame, limits: Limits) -> DataFrame:
    """Find the minutes in which each sensor overheated after at least a minute with no hot reading.

    Only a minute's first hot reading can be an onset, so a one-minute lookback is sufficient.
    """
    time_bounds = (
        F.min("reading_time").alias("first"),
        F.max("reading_time").alias("last"),
    )
    hot_minutes = aggregate_by_sensor_minute(
        log.where(is_too_hot(limits)), *time_bounds
    )
    previous_hot_time = lag("last").over(
        Window.partitionBy("sensor_id", "block").orderBy("minute")
    )
    return (
        assign_overlapping_blocks(hot_minutes, "minute", DAY, look_back=MINUTE)
        .withColumn(
            "still_hot",
            null_as_false(col("first") <= previous_hot_time + seconds_interval(60)),
        )
        .where(col("own") & ~col("still_hot"))
        .select("sensor_id", "minute")
    )


def links(onsets: DataFrame, always_listed: int = MAX_UNPRUNED_TRIPLES) -> DataFrame:
    """Build enough edges to connect all sensors sharing three onset minutes, with no false edges.

    Sensors with identical minutes are linked first and deduplicated to one representative. A
    self-join on minute would be quadratic in the sensors per minute. Instead, each sensor's minute
    triples are enumerated and it is linked to the lowest sensor id with the same triple, at a cost
    independent of the number of sensors. The rare sensor with more triples than total onsets in its
    minutes falls back to a direct join that counts shared minutes. This is the size-aware overlap
    join of Deng, Tao and Li, SIGMOD 2018.
    """
    identical_edges = materialize(_match_identical_sensors(onsets))
    representatives = identical_edges.where(col("sensor_id") == col("partner"))
    shared_onsets = _filter_shared_onsets(
        onsets.join(representatives, "sensor_id", "left_semi"), always_listed
    )
    triple_edges = _with_min_partner(
        materialize(_build_candidate_triples(shared_onsets.where("lists"))),
        _TRIPLE_COLUMNS,
    )
    return identical_edges.union(triple_edges.select(*identical_edges.columns)).union(
        _link_by_shared_count(shared_onsets)
    )


def _match_identical_sensors(onsets: DataFrame) -> DataFrame:
    """Map each sensor with three or more onsets to the lowest ``partner`` with identical minutes."""
    digest = array(*[bit_xor(xxhash64(lit(salt), "minute")) for salt in range(2)])
    sensors = onsets.groupBy("sensor_id").agg(
        digest.alias("digest"), count("*").alias("minutes")
    )
    sensors = sensors.where(col("minutes") >= 3)
    return _with_min_partner(sensors, ["digest"], min_holders=1).select(
        "sensor_id", "partner"
    )


def _filter_shared_onsets(onsets: DataFrame, always_listed: int) -> DataFrame:
    shared_minutes = (
        onsets.groupBy("minute").agg(count("*").alias("crowd")).where(col("crowd") > 1)
    )
    minute_count = col("minutes").cast("double")
    triple_count = minute_count * (minute_count - 1) * (minute_count - 2) / 6
    sensors = (
        onsets.join(shared_minutes, "minute")
        .groupBy("sensor_id")
        .agg(count("*").alias("minutes"), F.sum("crowd").alias("crowd"))
        .where(col("minutes") >= 3)
        .select(
            "sensor_id",
            (triple_count <= greatest("crowd", lit(always_listed))).alias("lists"),
        )
    )
    return materialize(
        onsets.join(shared_minutes, "minute", "left_semi").join(sensors, "sensor_id")
    )


def _build_candidate_triples(onsets: DataFrame) -> DataFrame:
    """Enumerate each sensor's minute triples, using only pairs shared with another sensor."""
    pairs = materialize(
        _explode_minute_pairs(onsets, ["sensor_id"], "minute", "first", "second")
    )
    shared_pairs = _with_min_partner(pairs, ["first", "second"])
    return _explode_minute_pairs(
        shared_pairs, ["sensor_id", "first"], "second", "second", "third"
    )


def _explode_minute_pairs(
    df: DataFrame, keys: list[str], minute_col: str, earlier_col: str, later_col: str
) -> DataFrame:
    minute_arrays = df.groupBy(*keys).agg(
        sort_array(collect_list(minute_col)).alias("minutes")
    )
    exploded = minute_arrays.select(
        "*", posexplode("minutes").alias("index", earlier_col)
    )
    later_minutes = F.slice("minutes", col("index") + 2, size("minutes"))
    return exploded.select(*keys, earlier_col, explode(later_minutes).alias(later_col))


def _with_min_partner(
    df: DataFrame, keys: list[str], min_holders: int = 2
) -> DataFrame:
    """Keep keys with at least ``min_holders`` sensors and add the lowest id as ``partner``."""
    partners = df.groupBy(*keys).agg(
        F.min("sensor_id").alias("partner"), count("*").alias("n")
    )
    return df.join(partners.where(col("n") >= min_holders).drop("n"), keys)


def _link_by_shared_count(onsets: DataFrame) -> DataFrame:
    partner_onsets = onsets.select("minute", col("sensor_id").alias("partner"))
    grouped_pairs = (
        onsets.where(~col("lists"))
        .join(partner_onsets, "minute")
        .groupBy("sensor_id", "partner")
    )
    return grouped_pairs.count().where(col("count") >= 3).drop("count")

"""Cluster sensors by their mean temperature and humidity."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    when,
)

from climalert.analytics.logs import filter_not_null
from climalert.functions.measures import METRICS
from climalert.functions.numbers import variance
from climalert.operators.rules import unpivot_averages
from climalert.scaling.ranks import percentile_rank, values_at_ranks
from climalert.sources.files import materialize

# A reassignment must gain more than floating-point noise, or k-means might never converge.
_MIN_GAIN = 1e-12


def cluster_profiles(log: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute each sensor's mean temperature and humidity and assign one of up to four clusters.

    Runs k-means on the standardised means, initialised by splitting at the two medians. No
    iteration can increase the cost, so the result is deterministic and never worse than the initial
    split. Stops once the fraction of sensors with a nearer centroid is at most ``tolerance``.
    Clusters are numbered from 1 in order of their minimum sensor ID.
    """
    profiles = (
        filter_not_null(log, "sensor_id", *METRICS)
        .groupBy("sensor_id")
        .agg(avg("temperature").alias("t_avg"), avg("humidity").alias("h_avg"))
    )
    profiles = materialize(profiles)
    sensor_count, t_stddev, h_stddev = profiles.agg(
        count("*"), sqrt(variance("t_avg")), sqrt(variance("h_avg"))
    ).first()
    if not sensor_count:
        return profiles.withColumn("cluster_id", lit(1))
    points = profiles.withColumns(
        {"x": col("t_avg") / (t_stddev or 1.0), "y": col("h_avg") / (h_stddev or 1.0)}
    )
    assignment = _initial_clusters(profiles)
    clusters = _summarize_clusters(points, assignment, lit(False))
    while True:
        distances = {
            c.label: F.pow(col("x") - c.x, 2) + F.pow(col("y") - c.y, 2)
            for c in clusters
        }
        candidates = [
            struct(distance.alias("distance"), lit(label).alias("label"))
            for label, distance in distances.items()
        ]
        nearest = array_min(array(*candidates))
        current_distance = coalesce(
            *[when(assignment == label, d) for label, d in distances.items()]
        )
        new_clusters = _summarize_clusters(
            points, nearest["label"], nearest["distance"] < current_distance - _MIN_GAIN
        )
        if sum(cluster.moved for cluster in new_clusters) <= tolerance * sensor_count:
            break
        assignment, clusters = nearest["label"], new_clusters
    labels = [
        cluster.label for cluster in sorted(clusters, key=lambda cluster: cluster.least)
    ]
    cluster_id = array_position(lit(labels), assignment).cast("int")
    return points.select(*profiles.columns, cluster_id.alias("cluster_id"))


def _initial_clusters(profiles: DataFrame) -> Column:
    ranks = {"median": percentile_rank(50)}
    rows = values_at_ranks(
        unpivot_averages(profiles), ["metric"], "average", 2**-10, ranks
    ).collect()
    median = {row.metric: row.median for row in rows}
    is_warm = col("t_avg") > median["temperature"]
    is_humid = col("h_avg") > median["humidity"]
    return 2 * is_warm.cast("int") + is_humid.cast("int")


def _summarize_clusters(
    points: DataFrame, assignment: Column, is_reassigned: Column
) -> list[Row]:
    """Collect each cluster's centroid, minimum sensor ID and reassignment count (up to 4 rows)."""
    return (
        points.groupBy(assignment.alias("label"))
        .agg(
            avg("x").alias("x"),
            avg("y").alias("y"),
            F.min("sensor_id").alias("least"),
            count_if(is_reassigned).alias("moved"),
        )
        .collect()
    )

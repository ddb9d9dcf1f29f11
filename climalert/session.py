"""Spark session helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Messages compress well and are expensive to decode, so split even small files across tasks.
SMALL_SPLIT_OPTIONS = {"spark.sql.files.openCostInBytes": str(256 * 1024)}

# Applied only to options that the deployment has not set explicitly.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.broadcastTimeout": "600",
    "spark.sql.debug.maxToStringFields": "200",
    **SMALL_SPLIT_OPTIONS,
}

# Recording the Python call site of every column multiplies the JVM calls needed to build a plan.
STATIC_OPTIONS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

# Allow adaptive query execution (AQE) to size the partitions of cached DataFrames too.
_ADAPTIVE_CACHE_OPTIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def open_session(job_name: str) -> SparkSession:
    """Get or create the session for a CLI job. Master and packages come from ``spark-submit``."""
    builder = SparkSession.builder.appName(f"climalert {job_name}").config(
        map=STATIC_OPTIONS
    )
    spark = builder.getOrCreate()
    for key, value in get_missing_options(spark, SESSION_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_missing_options(
    spark: SparkSession, options: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``options`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in options.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    with session_options(rows.sparkSession, _ADAPTIVE_CACHE_OPTIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

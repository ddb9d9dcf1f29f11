"""Default Spark options for streaming queries. Options set by the deployment take precedence."""

from pyspark.sql import SparkSession

from climalert.session import SMALL_SPLIT_OPTIONS, get_missing_options
from climalert.settings import Settings
from climalert.sources import files

# A file source lists its directories on every trigger, by default with one task per directory.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Without an isolated class loader, a query reuses the code compiled by earlier queries.
_SHARED_ARTIFACT_OPTIONS = {"spark.sql.artifact.isolation.enabled": "false"}

# Keep state on local disk instead of the heap, checkpoint only each batch's changes, and disable
# state row counting, which costs a lookup on every write.
_LARGE_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A plain rename is atomic on a mounted filesystem; Spark's default spawns a process per rename.
_MOUNTED_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


def build_stream_options(
    spark: SparkSession, settings: Settings, large_state: bool
) -> dict[str, str]:
    """Return the Spark options to apply while starting a job's streaming queries."""
    listing_options = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    }
    default_options = SMALL_SPLIT_OPTIONS | _SHARED_ARTIFACT_OPTIONS | listing_options
    if large_state:
        default_options |= _LARGE_STATE_OPTIONS
    if files.is_local_filesystem(spark, settings.path("checkpoint_root")):
        default_options |= _MOUNTED_CHECKPOINT_OPTIONS
    options = get_missing_options(spark, default_options)
    if settings.stream.state_partitions:
        options["spark.sql.shuffle.partitions"] = str(settings.stream.state_partitions)
    return options

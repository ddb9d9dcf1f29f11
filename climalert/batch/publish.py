"""Publish logged readings to the sensor topic."""

from pyspark.sql import SparkSession

from climalert.operators import readings
from climalert.session import SMALL_SPLIT_OPTIONS, session_options, get_missing_options
from climalert.settings import Settings
from climalert.sources.endpoints import open_sink
from climalert.sources.reading_log import read_log
from climalert.sources.tables import Batch


def publish_readings(spark: SparkSession, settings: Settings) -> None:
    """Send every row of the reading log to the sensor topic as a keyed JSON message.

    Not idempotent: each run republishes all rows with new keys.
    """
    messages = readings.encode(read_log(spark, settings), settings.topics.readings)
    with session_options(spark, get_missing_options(spark, SMALL_SPLIT_OPTIONS)):
        open_sink(settings).send(messages, Batch.single())

"""Reader for the sensor readings logged by the devices themselves."""

from pyspark.sql import DataFrame, SparkSession

from climalert.schemas import LOGGED_READING_SCHEMA
from climalert.settings import Settings


def read_log(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the Parquet file or folder configured by the ``reading_log`` setting."""
    return spark.read.schema(LOGGED_READING_SCHEMA).parquet(
        settings.path("reading_log")
    )

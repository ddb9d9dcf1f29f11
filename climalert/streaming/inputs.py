"""Shared inputs for streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from climalert.functions.times import exact_time
from climalert.operators import readings
from climalert.operators.rules import MaterializedRules
from climalert.settings import Settings
from climalert.sources.endpoints import open_source
from climalert.sources.rule_file import read_rule_file


def sensor_records(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the sensor topic as a stream of raw records."""
    return open_source(settings).stream(spark, settings.topics.readings)


def read_sensor_stream(
    spark: SparkSession,
    settings: Settings,
    parse_time: readings.TimeParser = exact_time,
) -> DataFrame:
    """Read the sensor topic as a stream of valid readings."""
    return readings.good_readings(sensor_records(spark, settings), parse_time)


def rules_in_force(spark: SparkSession, settings: Settings) -> MaterializedRules:
    """Load a snapshot of the rule file. Edits take effect on restart, never mid-run."""
    return MaterializedRules.of(read_rule_file(spark, settings.path("rule_file")))

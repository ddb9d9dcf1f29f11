"""Input validation for the rule file and sensor topic records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from climalert.operators import readings
from climalert.operators.rules import parse_rules
from climalert.schemas import RECORD_SCHEMA
from climalert.session import cached
from climalert.settings import Settings
from climalert.sources.endpoints import open_source
from climalert.sources.quarantine import drop_raw_value_if_valid
from climalert.sources.rule_file import read_rule_file
from climalert.sources.tables import PartitionedTable

GOOD_READINGS = PartitionedTable(
    "good_readings",
    "msg_key binary, msg_partition int, msg_offset bigint, msg_time timestamp_ntz, "
    "sensor_id bigint, event_time timestamp_ntz, temperature int, humidity int, msg_date date",
    ("msg_date",),
    never_null="msg_offset",
    clustered=True,
)

QUARANTINED_RECORDS = PartitionedTable(
    "quarantined_records",
    f"{RECORD_SCHEMA}, reason string, msg_date date",
    ("msg_date",),
    never_null="msg_offset",
)


class LostRecordsError(RuntimeError):
    """Raised when the number of records written differs from the number read."""


@dataclass(frozen=True)
class SplitReport:
    """Counts of valid and quarantined records."""

    good: int
    quarantined: int


def preview_rules(spark: SparkSession, settings: Settings) -> DataFrame:
    """Load the rule file as a typed table and print its first rows."""
    rules = parse_rules(read_rule_file(spark, settings.path("rule_file")))
    rules.show(settings.stream.console_rows)
    return rules


def split_topic(spark: SparkSession, settings: Settings) -> SplitReport:
    """Split the sensor topic into typed readings and quarantined records, and reconcile counts.

    Both tables are fully overwritten to match the topic's current contents.
    """
    valid_table = GOOD_READINGS.at(settings)
    quarantine_table = QUARANTINED_RECORDS.at(settings)
    records = open_source(settings).read(spark, settings.topics.readings)
    dated_records = records.withColumn("msg_date", col("msg_time").cast("date"))
    with cached(
        drop_raw_value_if_valid(readings.decode(dated_records)).drop("time_text")
    ) as decoded:
        valid_readings, malformed_records = readings.split_malformed(decoded)
        valid_table.replace_where(valid_readings, lit(True))
        quarantine_table.replace_where(malformed_records, lit(True))
        input_count = decoded.count()
    report = SplitReport(
        valid_table.read(spark).count(), quarantine_table.read(spark).count()
    )
    if report.good + report.quarantined != input_count:
        raise LostRecordsError(f"read {input_count} records but stored {report}")
    return report

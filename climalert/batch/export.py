"""Export a snapshot of a deployment for use in reports and replays."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from climalert.settings import Settings
from climalert.sources import snapshot
from climalert.sources.endpoints import open_source
from climalert.sources.reading_log import read_log
from climalert.sources.rule_file import read_rule_file


def take_snapshot(spark: SparkSession, settings: Settings) -> list[str]:
    """Copy the topics, the rule files and the reading log into a new snapshot folder.

    Files that are not configured are skipped. Returns the names of the tables written. An existing
    snapshot is never overwritten: the job fails at the first table that already exists.
    """
    folder = settings.path("snapshot_folder")
    topics = settings.topics
    source = open_source(settings)
    tables = {
        "sensor_messages": source.read(spark, topics.readings),
        "window_alert_messages": source.read(spark, topics.window_alerts),
        "reading_alert_messages": source.read(spark, *topics.reading_alerts),
    }
    if settings.rule_file:
        tables["alert_rules"] = read_rule_file(spark, settings.rule_file)
    if settings.draft_rule_file:
        tables["draft_rules"] = read_rule_file(spark, settings.draft_rule_file)
    if settings.reading_log:
        tables["sensor_readings"] = read_log(spark, settings)
    for name, df in tables.items():
        conformed = df.to(StructType.fromDDL(snapshot.TABLE_SCHEMAS[name]))
        conformed.write.parquet(snapshot.table_path(folder, name))
    return list(tables)

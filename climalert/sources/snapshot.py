"""Read Parquet snapshots of the service's data: device logs, topics, rules and event files."""

from pyspark.sql import DataFrame, SparkSession

from climalert import schemas

TABLE_SCHEMAS = {
    "sensor_readings": schemas.LOGGED_READING_SCHEMA,
    "sensor_messages": schemas.RECORD_SCHEMA,
    "window_alert_messages": schemas.RECORD_SCHEMA,
    "reading_alert_messages": schemas.RECORD_SCHEMA,
    "event_lines": schemas.EVENT_LINE_SCHEMA,
    "alert_rules": schemas.RAW_RULE_SCHEMA,
    "draft_rules": schemas.RAW_RULE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a snapshot table, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))

"""Reading history from the logs and the topic, deduplicated to one reading per sensor and second.

Topic readings take precedence over logged readings, and later messages over earlier ones. Ties
between logged readings are broken by highest temperature, then humidity. Because this is a max
aggregation, merges are idempotent and order-independent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from climalert.functions.times import period_start
from climalert.operators.payloads import ARRIVAL_ORDER
from climalert.operators.readings import good_readings
from climalert.settings import Settings
from climalert.sources.endpoints import open_source
from climalert.sources.reading_log import read_log
from climalert.sources.tables import PartitionedTable

HISTORY = PartitionedTable(
    "reading_history",
    "sensor_id bigint, event_time timestamp_ntz, temperature int, humidity int, logged boolean, "
    "msg_time timestamp_ntz, msg_partition int, msg_offset bigint, event_date date",
    ("event_date",),
)


def merge_log(spark: SparkSession, settings: Settings) -> None:
    """Upsert the reading log into the history table."""
    log = read_log(spark, settings).withColumns(
        {
            "event_time": period_start("reading_time", "1 second"),
            "logged": lit(True),
            "msg_time": lit(None).cast("timestamp_ntz"),
            "msg_partition": lit(None).cast("int"),
            "msg_offset": lit(None).cast("bigint"),
        }
    )
    HISTORY.at(settings).upsert(
        _deduplicate_by_sensor_second(log), _deduplicate_by_sensor_second
    )


def merge_topic(spark: SparkSession, settings: Settings) -> None:
    """Upsert the sensor topic into the history table, rewriting only affected date partitions."""
    records = open_source(settings).read(spark, settings.topics.readings)
    topic_readings = good_readings(records).withColumn("logged", lit(False))
    HISTORY.at(settings).upsert(
        _deduplicate_by_sensor_second(topic_readings), _deduplicate_by_sensor_second
    )


def read_history(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the history with each row's merge ``outcome``: ``kept``, ``inserted`` or ``replaced``."""
    outcome = (
        when(col("msg_time").isNull(), "kept")
        .when(col("logged"), "replaced")
        .otherwise("inserted")
    )
    history = HISTORY.load(spark, settings)
    return history.select(
        "sensor_id", "event_time", "temperature", "humidity", outcome.alias("outcome")
    )


def _deduplicate_by_sensor_second(rows: DataFrame) -> DataFrame:
    preferred_reading = F.max(struct(*ARRIVAL_ORDER, "temperature", "humidity"))
    return (
        rows.where(col("sensor_id").isNotNull())
        .groupBy("sensor_id", "event_time")
        .agg(preferred_reading.alias("winner"), bool_or("logged").alias("logged"))
        .select("sensor_id", "event_time", "logged", "winner.*")
        .withColumn("event_date", col("event_time").cast("date"))
    )
